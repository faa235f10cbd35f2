"""Compare two sets of rows in which rows may repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bag_difference(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Distinct rows that ``before`` and ``after`` hold in different numbers.

    Both have the same columns; NULL equals NULL.  Returns the columns with
    ``rows_before``, ``rows_after`` and ``kind``: ``added`` when no row of ``before`` has
    the key, ``removed`` when none of ``after`` has it, else ``changed``.
    """
    columns = before.columns
    both = before.withColumn("old", F.lit(1)).unionByName(after.withColumn("old", F.lit(0)))
    counts = both.groupBy(*columns).agg(F.sum("old").alias("rows_before"), F.sum(1 - F.col("old")).alias("rows_after"))
    same_key = Window.partitionBy(key)
    kind = (
        F.when(F.sum("rows_before").over(same_key) == 0, "added")
        .when(F.sum("rows_after").over(same_key) == 0, "removed").otherwise("changed")
    )
    return counts.withColumn("kind", kind).where("rows_before <> rows_after")


def apply_difference(rows: DataFrame, difference: DataFrame) -> DataFrame:
    """The later set of rows, from the earlier one and :func:`bag_difference`."""
    columns = rows.columns
    counts = rows.groupBy(*columns).agg(F.count("*").alias("number")).unionByName(
        difference.select(*columns, (F.col("rows_after") - F.col("rows_before")).alias("number"))
    )
    totals = counts.groupBy(*columns).agg(F.sum("number").alias("number")).where("number > 0")
    return totals.withColumn("number", F.explode(F.sequence(F.lit(1).cast("long"), F.col("number")))).select(*columns)
