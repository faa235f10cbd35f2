"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citaflow.session import checkpoint


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(
        F.count("*").alias("edges"),
        F.sum(F.xxhash64("node", "root").cast("decimal(38,0)")).alias("sum"),
    ).first()
    return row["edges"], int(row["sum"] or 0)


def _large_star(edges: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
    return (
        both.where("root > node").join(least, "node")
        .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        edges.join(least, "node").where("root <> least")
        .select(F.col("root").alias("node"), F.col("least").alias("root"))
        .unionByName(least.withColumnRenamed("least", "root")).distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has two integer columns in any order.  Returns ``node`` and
    ``root``, one row per id that is linked with a smaller one; an id that is
    absent is its own root.  NULLs and links of an id with itself count for
    nothing.  The number of steps grows with the logarithm of the component
    size, and a node with very many links is only ever pre-aggregated.
    """
    one, other = links.columns[:2]
    edges = checkpoint(
        links.where(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("node"), F.least(one, other).alias("root"))
        .distinct()
    )
    before, after = None, _fingerprint(edges)
    while before != after:
        edges = checkpoint(_small_star(_large_star(edges)))
        before, after = after, _fingerprint(edges)
    return edges
