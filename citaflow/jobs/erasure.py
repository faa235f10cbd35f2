"""Erase deleted accounts from the raw tables before anything is built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.jobs.warehouse import open_catalog

CLEANED = "cleaned"
#: Column with the account that a row is about, and columns that refer to other accounts.
ACCOUNT_COLUMNS = {
    "portal_users": ("id", ("created_by", "updated_by")),
    "identity_docs": ("id", ()),
    "account_changes": ("id", ()),
    "service_requests": (None, ("account_id",)),
}


def erase_accounts(table: DataFrame, deleted: DataFrame, owner: str | None, references: tuple[str, ...]) -> DataFrame:
    """The table's rows with ``removed``, whether the row must go, and ``cleared``, whether it lost a reference.

    ``deleted`` has one column ``id`` with the erased accounts.  References to them
    become NULL, in rows that must go as well.
    """
    def erased(rows: DataFrame, column: str, name: str) -> DataFrame:
        # The planner sends the ids to the table only while they are few; a column that
        # names one account in many rows is spread by adaptive execution.
        return rows.join(deleted.select(F.col("id").alias(column), F.lit(True).alias(name)), column, "left")

    columns = table.columns
    rows = erased(table, owner, "removed") if owner else table.withColumn("removed", F.lit(None).cast("boolean"))
    for column in references:
        rows = erased(rows, column, f"__{column}")
    lost = [F.coalesce(F.col(f"__{column}"), F.lit(False)) for column in references]
    kept = {column: F.when(~gone, F.col(column)) for column, gone in zip(references, lost)}
    removed = F.coalesce("removed", F.lit(False))
    return rows.select(
        *(kept.get(column, F.col(column)).alias(column) for column in columns), removed.alias("removed"),
        (~removed & F.greatest(F.lit(False), *lost, F.lit(False))).alias("cleared"),
    )


def erase_deleted_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned copies of four raw tables into layer ``cleaned`` and report what was erased.

    The raw tables stay as they are.  The report counts from the columns that name
    accounts alone, so no erased row is kept for it.
    """
    cat = open_catalog(spark, data_dir)
    deleted = cat.raw("portal_users").where("is_deleted = 1").select("id").distinct()
    report = None
    for name, (owner, references) in ACCOUNT_COLUMNS.items():
        marked = erase_accounts(cat.raw(name), deleted, owner, references)
        cat.store_table(marked.where("NOT removed").drop("removed", "cleared"), name, CLEANED)
        row = marked.select(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_before"), F.count_if("removed").alias("removed"), F.count_if("cleared").alias("cleared")
        )
        report = row if report is None else report.unionByName(row)
    return report


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

_DELETED = "(SELECT id FROM portal_users WHERE is_deleted = 1)"


def _report_sql(table: str, owner: str | None, references: tuple[str, ...]) -> str:
    removed = f"coalesce({owner} IN {_DELETED}, false)" if owner else "false"
    cleared = " OR ".join(f"coalesce({column} IN {_DELETED}, false)" for column in references) or "false"
    return f"""SELECT '{table}' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE {removed}) AS removed,
        count(*) FILTER (WHERE NOT {removed} AND ({cleared})) AS cleared FROM {table}"""


ERASE_DELETED_ACCOUNTS_CHECK_SQL = " UNION ALL ".join(
    _report_sql(table, *columns) for table, columns in ACCOUNT_COLUMNS.items()
)
