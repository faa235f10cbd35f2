"""Mix sources to target weights along a training curriculum.

Every source gets a target number of words and a schedule that says how its
share changes during training.  Its documents, in a hashed order, fill the
target from their running word count, several times over if the source is
smaller than its target.  The running count, put through the inverse of the
schedule's integral, is the moment in training at which a copy is due; sorting
by it gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citaflow.llm.text_columns import words_in
from citaflow.sources.tables import read_table

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How much a source's share grows from the middle to the end of training, repeating:
#: at 0.5 it rises from half its mean to one and a half times.
SLOPES = (0.5, 0.0, -0.5)
#: How often a document may be seen.
MOST_COPIES = 3
#: Documents of a source whose running word count one task works out.
GROUP_ROWS = 2_000


def _repeating(values: tuple, order: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), ((order - 1) % len(values)).cast("int"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words of each source, from its ``source`` name, ``source_size`` and other columns.

    The targets share the total size by weight.  None exceeds ``MOST_COPIES``
    times its source; the excess goes to the others by weight.  So every target
    is the smaller of its limit and a common level times its weight: with the
    sources ordered by limit over weight, the level is that of the first source
    which stays within its limit.
    """
    everything = Window.partitionBy()
    limited = sizes.withColumn("order", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))).select(
        "*", _repeating(WEIGHTS, F.col("order")).cast("double").alias("weight"), _repeating(SLOPES, F.col("order")).alias("slope"),
        (F.col("source_size") * float(MOST_COPIES)).alias("limit"),
    ).withColumn("reach", F.col("limit") / F.col("weight"))
    before = Window.orderBy("reach", "order").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("reach", "order").rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levelled = limited.withColumn("level", rest / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("reach"), F.struct("reach", "order", "level"))).over(everything)["level"]
    return levelled.withColumn("common", level).select(
        *sizes.columns, "slope", F.least("limit", F.col("common") * F.col("weight")).alias("target")
    )


def _moment(share: Column, slope: Column) -> Column:
    """Training time in [0, 1] by which a source has given ``share`` of its target.

    Its share of the mix at time t is 1 + slope * (2t - 1) times the mean; the
    integral slope * t^2 + (1 - slope) * t is solved for t.
    """
    steady = 1 - slope
    return 2 * share / (steady + F.sqrt(steady * steady + 4 * slope * share))


def mix_sources(documents: DataFrame, carried: list[str], source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Decide how often each document is seen, and when first.

    Returns one row per input row: ``document`` (struct of the ``carried``
    columns), ``size`` (words of the text), ``source_size``, ``target`` (words
    wanted from the source), ``copies`` (0 to 3), ``taken`` (words with repeats)
    and ``position`` (training time of the first copy, NULL if not taken).  A NULL
    source is a source of its own, the last one; a NULL text has no words.  The
    order hashes the carried columns, so reruns agree.
    """
    sized = documents.select(
        F.struct(*(F.col(f"`{name}`") for name in carried)).alias("document"),
        F.col(source_column).alias("source"), words_in(F.col(text_column)).alias("size"),
    ).withColumn("code", F.xxhash64("document"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(totals).withColumn("groups", F.ceil(F.col("rows") / GROUP_ROWS)).drop("rows").withColumnRenamed("source", "name")
    same_source = F.col("source").eqNullSafe(F.col("name"))
    grouped = sized.join(targets, same_source).drop("name").withColumn("group", F.pmod(F.col("code"), F.col("groups")))
    sums = grouped.groupBy("source", "group").agg(F.sum("size").alias("group_size"))
    earlier = Window.partitionBy("source").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col("source").alias("name"), F.col("group").alias("part"), F.coalesce(F.sum("group_size").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("source", "group").orderBy("code", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = grouped.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(
        starts, same_source & (F.col("group") == F.col("part"))
    ).withColumn("middle", F.col("start") + F.col("within") + F.col("size") / 2)
    copies = F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))
    copies = F.when(F.col("source_size") > 0, F.greatest(F.lit(0), F.least(copies, F.lit(MOST_COPIES)))).otherwise(0).cast("int")
    return placed.withColumn("copies", copies).select(
        "document", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"),
        F.when(F.col("copies") > 0, _moment(F.col("middle") / F.col("target"), F.col("slope"))).alias("position"),
        "middle", "slope",
    )


def training_order(documents: DataFrame, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mixed documents in training order: one row per copy, with the input's columns."""
    mixed = mix_sources(documents, documents.columns, source_column, text_column)
    copies = mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    share = F.least((F.col("middle") + F.col("copy") * F.col("source_size")) / F.col("target"), F.lit(1.0))
    return copies.orderBy(_moment(share, F.col("slope"))).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of every document in the mix of all sources, in order of its first use."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"), ["doc_id"])
    # Documents that the mix leaves out share a NULL position; the hash spreads them over tasks.
    return mixed.orderBy("position", F.xxhash64("document")).select("document.doc_id", "size", "source_size", "target", "taken", "copies", "position")
