"""Judge texts by their perplexity under a model of trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney smoothing over
runs of four characters.  Its counts stay in tables dealt out by hash, whatever
their size:

1. Documents are dealt into parts.  Each part sends every run that it holds once,
   with how often its trusted texts have it.
2. Joins between the tables of long and short runs turn the counts into chances.
3. Each part gets the chances of its own runs back and scores its documents.

A language has a limited number of such runs in use, so a part sends far less than
its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.quality_rules import trusted_documents
from citaflow.session import checkpoint, checkpoint_columns
from citaflow.sources.tables import read_table

ORDER = 4
#: Bits of a character in the number of a run, and how many numbers a character may have.
BITS = 16
SYMBOLS = 2**BITS
#: Characters of a part's documents, about.
PART_CHARS = 20_000_000
#: Share of a language's trusted texts that stay within its limit.
QUANTILE = 0.995
#: Factor on the limit for texts that the model has not seen.
MARGIN = 1.05
#: Characters of texts handled at once; only a longer single text takes more.
SLICE_CHARS = 2_000_000


def text_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the run that each character ends, and the texts' lengths; a text begins after three line ends.

    Characters beyond the first 65,536 share the 6,400 numbers of private ones.
    """
    lengths = np.array([len(text) for text in texts], dtype=np.int64)
    line = "".join("\n" * (ORDER - 1) + text for text in texts)
    symbols = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    symbols = np.where(symbols < SYMBOLS, symbols, 0xE000 + symbols % np.uint64(6400))
    count = max(len(symbols) - ORDER + 1, 0)
    runs = np.zeros(count, dtype=np.uint64)
    for place in range(ORDER):
        runs = runs << np.uint64(BITS) | symbols[place : place + count]
    # Runs that begin in one text and end in the next one's line ends are left out.
    gaps = (ORDER - 1) * np.repeat(np.arange(len(texts)), lengths)
    return runs[np.arange(lengths.sum()) + gaps].view(np.int64), lengths


def _slices(texts: list[str | None]):
    """Consecutive texts, some at a time, with the place of the first."""
    first, size = 0, 0
    for place, text in enumerate(texts):
        if size and size + len(text or "") > SLICE_CHARS:
            yield first, [text or "" for text in texts[first:place]]
            first, size = place, 0
        size += len(text or "")
    if first < len(texts):
        yield first, [text or "" for text in texts[first:]]


def _by_part(batches):
    """(part, rows) of consecutive rows of one part, and (part, None) after its last one."""
    current = None
    for batch in batches:
        parts = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)] if len(parts) else [0]
        for start, end in zip(edges, edges[1:]):
            if current is not None and parts[start] != current:
                yield current, None
            current = int(parts[start])
            yield current, batch.slice(start, end - start)
    if current is not None:
        yield current, None


def _added(runs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each run once, with its counts added up."""
    order = np.argsort(runs, kind="stable")
    runs, counts = runs[order], counts[order]
    firsts = np.flatnonzero(np.diff(runs, prepend=runs[:1] - 1))
    return runs[firsts], np.add.reduceat(counts, firsts) if len(firsts) else counts


def _count_batches(batches):
    """Every run of a part, with its number in trusted texts; the trusted ids come before the documents."""
    known, trusted = (np.zeros(0, np.int64), np.zeros(0, np.int64)), set()
    for part, rows in _by_part(batches):
        if rows is None:
            runs, counts = known
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), part), pa.int32()), pa.array(runs), pa.array(counts)], names=["part", "run", "count"])
            known, trusted = (np.zeros(0, np.int64), np.zeros(0, np.int64)), set()
            continue
        is_document = rows.column(1)
        trusted.update(rows.filter(pc.invert(is_document)).column(2).to_pylist())
        documents = rows.filter(is_document)
        marks = np.array([number in trusted for number in documents.column(2).to_pylist()], dtype=bool)
        for first, texts in _slices(documents.column(3).to_pylist()):
            runs, lengths = text_runs(texts)
            good = np.repeat(marks[first : first + len(texts)], lengths)
            for chosen, weight in ((good, 1), (~good, 0)):
                found, counts = np.unique(runs[chosen], return_counts=True)
                known = _added(np.concatenate([known[0], found]), np.concatenate([known[1], counts * weight]))


def chances(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """Chance of each run's last character after the others: columns ``run`` and ``chance``.

    ``counts`` has ``run`` and ``count``, 0 for runs that trusted texts lack.  Shorter
    runs count in how many different longer ones they end.  Three discounts, for
    counts of one, two, and more, come from the numbers of runs seen one to four times.
    """
    if order == 0:
        return counts.select("run", F.lit(1 / SYMBOLS).alias("chance"))
    counts = checkpoint(counts)
    shorter = F.col("run").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1))
    lower = chances(counts.groupBy(shorter.alias("run")).agg(F.count_if(F.col("count") > 0).alias("count")), order - 1)

    seen = [max(number, 1) for number in counts.agg(*(F.count_if(F.col("count") == number) for number in range(1, 5))).first()]
    ratio = seen[0] / (seen[0] + 2 * seen[1])
    one, two, more = (
        min(max(number - (number + 1) * ratio * seen[number] / seen[number - 1], 0.1), number - 0.1) for number in (1, 2, 3)
    )
    count = F.col("count")
    discount = F.when(count == 0, 0.0).when(count == 1, one).when(count == 2, two).otherwise(more)
    known = counts.select("run", "count", shorter.alias("shorter"), F.shiftrightunsigned("run", BITS).alias("before"), discount.alias("discount"))
    before = known.groupBy("before").agg(F.sum("count").alias("total"), F.sum("discount").alias("spare"))
    joined = known.join(before, "before").join(lower.select(F.col("run").alias("shorter"), F.col("chance").alias("rest")), "shorter")
    own = (F.col("count") - F.col("discount") + F.col("spare") * F.col("rest")) / F.col("total")
    return joined.select("run", F.when(F.col("total") > 0, own).otherwise(F.col("rest")).alias("chance"))


def _score_batches(batches):
    """Perplexity of each document; the chances of a part's runs come before its documents."""
    runs, logs, ready = [], [], None
    for _, rows in _by_part(batches):
        if rows is None:
            runs, logs, ready = [], [], None
            continue
        places = np.flatnonzero(rows.column(1).is_valid().to_numpy(zero_copy_only=False))
        table = rows.take(pa.array(places))
        runs.append(table.column(1).to_numpy())
        logs.append(np.log(table.column(2).to_numpy()))
        documents = rows.slice(len(places))
        if not len(documents):
            continue
        if ready is None:
            every = np.concatenate(runs)
            order = np.argsort(every)
            ready = every[order], np.concatenate(logs)[order]
        for first, texts in _slices(documents.column(4).to_pylist()):
            found, lengths = text_runs(texts)
            sums = np.concatenate([[0.0], np.cumsum(ready[1][np.searchsorted(ready[0], found)])]) if len(found) else np.zeros(1)
            ends = np.cumsum(lengths)
            mean = (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)
            values = pa.array(np.exp(-mean), mask=lengths == 0)
            yield pa.RecordBatch.from_arrays([documents.column(3).slice(first, len(texts)), values], names=["document", "perplexity"])


def text_perplexity(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Perplexity for each character of every whole text, under a model of the trusted ones.

    ``documents`` has ``id``, ``text`` and others, which are returned with
    ``perplexity`` in place of ``text``: NULL for NULL and empty texts.  ``trusted`` has
    the distinct ids of trusted texts.
    """
    size = documents.agg(F.sum(F.char_length("text"))).first()[0] or 0
    part = F.pmod(F.xxhash64("id"), F.lit(size // PART_CHARS + 1)).cast("int").alias("part")
    # The trusted ids travel with the texts, which a join would move once more.
    ids = trusted.where("id IS NOT NULL").select(part, F.lit(False).alias("is_document"), "id", F.lit(None).cast("string").alias("text"))
    dealt = ids.union(documents.select(part, F.lit(True), "id", "text")).repartition("part").sortWithinPartitions("part", "is_document")
    counted = checkpoint_columns(dealt.mapInArrow(_count_batches, "part int, run long, count long"))
    table = chances(counted.groupBy("run").agg(F.sum("count").alias("count")))
    own = checkpoint_columns(counted.select("part", "run").join(table, "run").select("part", "run", "chance"))
    document = F.struct(*(name for name in documents.columns if name != "text")).alias("document")
    texts = documents.select(part, document, "text")
    rows = own.unionByName(texts, allowMissingColumns=True).repartition("part").sortWithinPartitions("part", F.col("run").isNull())
    kind = texts.schema["document"].dataType.simpleString()
    return rows.mapInArrow(_score_batches, f"document {kind}, perplexity double").select("document.*", "perplexity")


def judge_perplexity(
    documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Perplexity of every whole text, and whether it is within its language's limit.

    The limit is a quantile over the language's trusted texts; a language without
    any, NULL included, gets the largest limit there is.  Returns one row per input
    row: the id and language columns, ``perplexity`` (for each character; NULL for NULL
    and empty texts, which are not kept), ``most`` and ``kept``.  Without a trusted
    text every text with content is kept.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).cast("string").alias("text"))
    known = trusted.select(F.col(id_column).alias("id")).distinct()
    scored = checkpoint_columns(text_perplexity(rows, known))
    limits = scored.where("language IS NOT NULL").join(known, "id").groupBy("language").agg(
        (F.percentile_approx("perplexity", QUANTILE, 10_000) * MARGIN).alias("most")
    )
    largest = limits.agg(F.max("most")).first()[0]
    # One row per language.
    return scored.join(F.broadcast(limits), "language", "left").select(
        F.col("id").alias(id_column), F.col("language").alias(language_column), "perplexity",
        F.coalesce("most", F.lit(largest if largest is not None else float("inf"))).alias("most"),
    ).withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("most"), F.lit(False)))


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents under the model of trusted ones."""
    return judge_perplexity(read_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))
