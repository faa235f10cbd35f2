"""Quality rules: repetition counts, and a likelihood ratio against trusted texts.

Two multinomials over hashed words and word pairs are counted, one over the
trusted texts and one over the whole corpus.  A text's score is the mean log
ratio of the two over its n-grams: near or above zero if it reads like the
trusted texts, far below if it does not.  A few insults hardly move that mean, so words that
the trusted texts avoid are also counted one by one.  Everything runs as column
expressions; the only thing that leaves the executors is two counts per bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.text_columns import WORD, text_words
from citaflow.sources.tables import read_table

#: Hash buckets of the multinomials.
BUCKETS = 8192
#: Finer buckets of single words, a multiple of ``BUCKETS``: the bound on what goes to the driver.
WORD_BUCKETS = 1 << 18
#: Smallest mean log ratio (nats for each n-gram) of a text that is kept.
LEAST_RATIO = -0.04
#: Weight of the assumption that trusted texts are like the corpus, as a count for each bucket.
PRIOR = 50
#: Log ratio below which a word is one that trusted texts avoid, and the prior count of its finer bucket.
AVOIDED_RATIO = -1.5
AVOIDED_PRIOR = 5
#: Largest share of such words in a text that is kept.
MOST_AVOIDED = 0.0125
#: Fewest words of a text that is kept.
LEAST_WORDS = 50
#: Largest share of words in repeated three-word runs, in percent.
MOST_REPEATED = 50
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\f\r"


def _runs(words: Column, width: int, reduce: Callable[[Column], Column] = lambda code: code) -> Column:
    """Hash of every run of ``width`` consecutive words."""
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda place: reduce(F.xxhash64(*(F.get(words, place + step) for step in range(width)))))


class Weights(NamedTuple):
    """Log ratio of each bucket, and the finer buckets of words that trusted texts avoid."""

    ratios: list[float]
    avoided: list[int]


def _bucket(code: Column, buckets: int) -> Column:
    return F.pmod(code, F.lit(buckets)).cast("int")


def _ngram_buckets(words: Column) -> Column:
    """Finer buckets of the words, then those of the pairs, numbered after them; modulo ``BUCKETS`` both are the multinomials'."""
    single = F.transform(words, lambda word: _bucket(F.xxhash64(word), WORD_BUCKETS))
    return F.concat(single, _runs(words, 2, lambda code: _bucket(code, BUCKETS) + WORD_BUCKETS))


def bucket_weights(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Weights:
    """Log of each bucket's share in the trusted texts over its share in the corpus.

    ``trusted`` names the trusted documents by id.  Their counts are drawn towards
    the corpus's share by ``PRIOR``, so that rare n-grams weigh little and good texts
    pass that nobody labelled.  Without a trusted text all weights are zero and no
    word is avoided.
    """
    # Both sides grow with the corpus, so they are merged, never broadcast.
    known = trusted.select(F.col(id_column).alias("id")).where("id IS NOT NULL").distinct().withColumn("known", F.lit(1)).hint("merge")
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = (
        texts.join(known, "id", "left").select("known", text_words(F.col("text")).alias("words"))
        .select("known", F.explode(_ngram_buckets(F.col("words"))).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("everywhere"), F.count("known").alias("trusted"))
    )
    found = counts.collect()
    share = sum(row["trusted"] for row in found) / max(sum(row["everywhere"] for row in found), 1)
    if not share:
        return Weights([0.0] * BUCKETS, [])

    def ratio(known: int, everywhere: int, prior: int) -> float:
        return log((known + prior) / (everywhere * share + prior))

    totals = [[0, 0] for _ in range(BUCKETS)]
    for bucket, everywhere, known in found:
        totals[bucket % BUCKETS][0] += known
        totals[bucket % BUCKETS][1] += everywhere
    avoided = [bucket for bucket, everywhere, known in found if bucket < WORD_BUCKETS and ratio(known, everywhere, AVOIDED_PRIOR) < AVOIDED_RATIO]
    return Weights([ratio(*total, PRIOR) for total in totals], avoided)


def _repeated_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside three-word runs that occur more than once."""
    runs = documents.withColumn("runs", _runs(F.col("words"), 3))
    # Most texts repeat nothing and skip the sort.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.transform("runs", lambda run, place: F.struct(run.alias("run"), place.alias("place")))
    ordered = runs.withColumn("ordered", F.when(repeats, F.array_sort(placed)))

    def equals_neighbour(item, place):
        before, after = F.get("ordered", place - 1)["run"], F.get("ordered", place + 1)["run"]
        return F.coalesce(before == item["run"], F.lit(False)) | F.coalesce(after == item["run"], F.lit(False))

    places = F.array_sort(F.transform(F.filter("ordered", equals_neighbour), lambda item: item["place"]))
    # A run covers three words, or those up to the next repeated run.
    covered = F.transform("places", lambda place, order: F.least(F.lit(3), F.coalesce(F.get("places", order + 1) - place, F.lit(3))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda total, count: total + count)
    return ordered.withColumn("places", places).withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def judge_quality(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count what the rules look at in every whole text, and decide on it.

    Returns one row per input row: ``document`` (the input row as a struct, so
    that its column names cannot clash), ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in three-word runs that occur more than once),
    ``n_avoided`` (words that trusted texts avoid), ``base_failed`` (too short or
    mostly repeated), ``ratio`` (mean log ratio of its n-grams, NULL without any)
    and ``kept``.  NULL and wordless texts have zero counts and fail.
    """
    ratios, avoided = bucket_weights(documents, trusted, id_column, text_column)
    weights = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counted = _repeated_words(
        documents.select(F.struct(*map(F.col, map("`{}`".format, documents.columns))).alias("document"), F.col(text_column).alias("text"))
        .withColumn("words", text_words(F.col("text")))
    ).select(
        "document", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.translate(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("lines"), "n_repeat_words", _ngram_buckets(F.col("words")).alias("buckets"),
    )
    ratio = F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(weights, bucket % BUCKETS)) / F.size("buckets")
    n_avoided = F.size(F.filter(F.slice("buckets", 1, F.col("n_words").cast("int")), lambda bucket: bucket.isin(avoided))).cast("long")
    repeated_lines = (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")
    judged = counted.select(
        "document", "n_words", "word_chars", "n_symbols", repeated_lines.alias("n_dup_lines"), "n_repeat_words", n_avoided.alias("n_avoided"),
        ((F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).alias("base_failed"),
        F.when(F.size("buckets") > 0, ratio).alias("ratio"),
    )
    usual = (F.col("ratio") >= LEAST_RATIO) & (F.col("n_avoided") <= MOST_AVOIDED * F.col("n_words"))
    kept = (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")
    # As the output of a generator, the verdict is worked out once.  A filter on a plain
    # column would be pushed down with all its steps written out inside each other.
    return judged.select(F.inline(F.array(F.struct(*judged.columns, kept))))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good and harmless."""
    return read_table(spark, data_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents."""
    judged = judge_quality(read_table(spark, data_dir, "documents").select("doc_id", "text"), trusted_documents(spark, data_dir)).drop("n_avoided")
    return judged.select("document.doc_id", *judged.columns[1:])
