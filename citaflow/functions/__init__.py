"""Column expressions whose semantics differ from Spark's defaults."""

from citaflow.functions.columns import (
    concat_null_safe,
    keyed_fraction,
    length_trimmed,
    load_timestamp,
    normalised_national_id,
    request_status,
    sql_string,
    string_to_int,
    truncate_to_int,
    typed_divide,
)

__all__ = [
    "concat_null_safe",
    "keyed_fraction",
    "length_trimmed",
    "load_timestamp",
    "normalised_national_id",
    "request_status",
    "sql_string",
    "string_to_int",
    "truncate_to_int",
    "typed_divide",
]
