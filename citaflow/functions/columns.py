"""Column expressions used by the warehouse models.

Each helper pins down a semantic that Spark's nearest built-in does not give
on its own (null handling, integer division, 32-bit overflow, hashing).  All
of them are built from JVM-side functions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

# Request status labels: 'Completo' when the account's request is complete.
COMPLETE = "Completo"
INCOMPLETE = "Incompleto"

# Placeholder document number that means "no number".
PLACEHOLDER_NATIONAL_ID = "000000000"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (quotes and backslashes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def concat_null_safe(*cols) -> Column:
    """Concatenate with NULL counted as the empty string.

    ``concat`` returns NULL as soon as one input is NULL, and
    ``concat_ws`` drops NULL inputs together with their separator; this keeps
    every literal piece, so a missing surname leaves a trailing space.
    """
    return F.concat(*[F.coalesce(_col(c), F.lit("")) for c in cols])


def request_status(is_active) -> Column:
    """'Completo' when the flag is 1; anything else, NULL included, is 'Incompleto'."""
    flag = _col(is_active)
    return F.when(flag == 1, F.lit(COMPLETE)).otherwise(F.lit(INCOMPLETE))


def length_trimmed(col) -> Column:
    """Character length ignoring trailing spaces."""
    return F.length(F.rtrim(_col(col)))


def string_to_int(col, on_error: str = "fail") -> Column:
    """Parse an optionally signed decimal integer into a 32-bit int.

    Empty text gives 0.  Text that is not an integer, or does not fit in 32
    bits, raises when ``on_error='fail'`` and gives NULL when ``'null'``.
    """
    text = _col(col)
    is_integer = text.rlike(r"^\s*[+-]?[0-9]+\s*$")
    value = F.when(text == "", F.lit(0)).when(is_integer, F.trim(text).try_cast("int"))
    if on_error == "null":
        return value
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'null'")
    return F.when(text.isNull(), F.lit(None).cast("int")).when(
        value.isNull(),
        F.raise_error(F.concat(F.lit("not a 32-bit integer: '"), text, F.lit("'"))),
    ).otherwise(value)


def truncate_to_int(col, result_type: str = "int") -> Column:
    """Drop the fraction toward zero and fit the result into ``result_type``.

    The default keeps a 32-bit result and raises on overflow whatever the
    session's ANSI setting; ``result_type='long'`` widens to 64 bits.
    """
    value = _col(col)
    truncated = F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value))
    if result_type == "long":
        return truncated.cast("long")
    if result_type != "int":
        raise ValueError("result_type must be 'int' or 'long'")
    return F.when(value.isNull(), F.lit(None).cast("int")).when(
        (truncated < _INT_MIN) | (truncated > _INT_MAX),
        F.raise_error(F.concat(F.lit("integer overflow: "), value.cast("string"))),
    ).otherwise(truncated.cast("int"))


def typed_divide(a, b, dtype_a=None, dtype_b=None) -> Column:
    """SQL-style division: truncating toward zero when both operands are integers.

    Pass the operands' Spark types to choose; without them the division is
    integral, which is the case for every amount in the warehouse.  A NULL
    operand gives NULL.
    """
    integral = (dtype_a is None or isinstance(dtype_a, IntegralType)) and (
        dtype_b is None or isinstance(dtype_b, IntegralType)
    )
    if integral:
        return F.call_function("div", _col(a).cast("long"), _col(b).cast("long"))
    return _col(a) / _col(b)


def keyed_fraction(seed, *keys) -> Column:
    """Map ``'<seed>:<key1>:<key2>...'`` to an integer in [0, 2^32).

    The value is the first 8 hex digits of the MD5 of the UTF-8 text, read
    as an unsigned integer.  It depends only on the row's own keys, so a
    sample or split built on it is the same under any partitioning and on
    any engine that can compute MD5.
    """
    # A NULL key hashes as an empty field, so the other fields keep their places.
    parts = [F.coalesce(_col(k).cast("string"), F.lit("")) for k in keys]
    text = F.concat_ws(":", F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def normalised_national_id(col) -> Column:
    """Document number without spaces and dashes; NULL when missing.

    Empty text and the all-zero placeholder count as missing.
    """
    cleaned = F.regexp_replace(_col(col), r"[ \-]", "")
    return F.when((cleaned == "") | (cleaned == PLACEHOLDER_NATIONAL_ID), None).otherwise(
        cleaned
    )


def load_timestamp(as_of: datetime | str | None = None) -> Column:
    """Audit time for a load: ``as_of`` when given, else the query's start time."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(as_of).cast("timestamp_ntz")
