"""Remove passages of 50 words that also occur in an earlier document.

1. Every window of 50 words is represented by its six-word phrase of smallest
   hash, so equal windows choose equal phrases.  A phrase chosen in more than one
   document is confirmed: it may stand for a recurring passage.
2. Documents are dealt into shards.  Each shard gets the confirmed phrases of its
   documents, compiles them into an Aho-Corasick automaton and streams the documents
   through it to locate every occurrence.  So automata stay small, and every document
   is read by one of them, however large the corpus is.
3. The windows behind the occurrences are compared exactly.  Neighbouring windows
   with the same phrase form a stretch; stretches that recur as a whole settle
   all their windows at once, and only distinct stretches are taken apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.word_hashes import find_words, mix, text_slices, windows
from citaflow.session import checkpoint, checkpoint_columns
from citaflow.sources.tables import read_table

WIDTH = 50
PHRASE = 6
#: Words handled at once, about; only a longer single text takes more.
PART_WORDS = 250_000
#: Documents that share an automaton, about.
SHARD_ROWS = 2000
#: Tasks over which the documents that share a passage are spread.
SALTS = 16


class Texts(NamedTuple):
    """Texts with at least one window: their rows, bytes and numbers of words; bounds and hashes of all words in order."""

    rows: np.ndarray
    data: bytes
    counts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    def only(self, kept: np.ndarray) -> Texts:
        """Some of the texts."""
        words = np.repeat(kept, self.counts)
        return Texts(self.rows[kept], self.data, self.counts[kept], self.starts[words], self.ends[words], self.hashes[words])


def _long_texts(column: pa.Array) -> Iterator[Texts]:
    """The texts with at least one window, a few megabytes at a time."""
    for first, data, bounds in text_slices(column):
        words = find_words(data, bounds)
        texts = Texts(np.arange(first, first + len(words.counts)), data.tobytes(), words.counts, words.starts, words.ends, words.hashes)
        long = words.counts >= WIDTH
        parts = np.cumsum(words.counts) // PART_WORDS
        for part in np.unique(parts[long]):
            yield texts.only(long & (parts == part))


def _first_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest value in every run of ``width`` values, found from shorter runs that overlap."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def _chosen(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the phrases by first word; the first word of each window, and that of the phrase that stands for it."""
    phrases = windows(texts.hashes, np.array([len(texts.hashes)]), PHRASE)[0]
    chosen = _first_smallest(phrases, WIDTH - PHRASE + 1)
    text_ends = np.repeat(np.cumsum(texts.counts), texts.counts)[: len(chosen)]
    firsts = np.flatnonzero(np.arange(WIDTH, len(chosen) + WIDTH) <= text_ends)
    return phrases.view(np.int64), firsts, chosen[firsts]


def _phrase_batches(batches):
    """Each phrase that stands for a window of a document, as hash and as words joined by one space."""
    for batch in batches:
        for texts in _long_texts(batch.column(1)):
            hashes, _, chosen = _chosen(texts)
            places = np.unique(chosen)
            owners = np.searchsorted(np.cumsum(texts.counts), places, side="right")
            order = np.lexsort((hashes[places], owners))
            places, owners = places[order], owners[order]
            # A text names a phrase once, however often it holds it.
            new = np.append(True, (np.diff(owners) != 0) | (np.diff(hashes[places]) != 0))
            places, owners = places[new], owners[new]
            bounds = zip(texts.starts[places].tolist(), texts.ends[places + PHRASE - 1].tolist(), strict=True)
            phrases = [b" ".join(texts.data[begin:end].split()) for begin, end in bounds]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts.rows[owners])), pa.array(hashes[places]), pa.array(phrases, pa.binary())], names=["id", "code", "phrase"]
            )


def _automaton(phrases: set[bytes]) -> ahocorasick.Automaton:
    """Automaton of whole-word phrases; bytes are read as one character each."""
    automaton = ahocorasick.Automaton()
    for phrase in phrases:
        automaton.add_word(f" {phrase.decode('latin-1')} ", len(phrase))
    automaton.make_automaton()
    return automaton


def _located(automaton: ahocorasick.Automaton, texts: Texts) -> np.ndarray:
    """Which words a recurring phrase begins at."""
    found, length = [], 0
    last = np.cumsum(texts.counts) - 1
    for begin, end in zip(texts.starts[last - texts.counts + 1].tolist(), texts.ends[last].tolist(), strict=True):
        line = b" ".join([b"", *texts.data[begin:end].split(), b""]).decode("latin-1")
        found += [length + stop - size for stop, size in automaton.iter(line)]
        length += len(line)
    # Where each word begins in these lines, one after the other: a space follows each word and opens each line.
    sizes = texts.ends - texts.starts
    starts = np.cumsum(sizes + 1) - sizes + np.repeat(np.arange(len(texts.counts)), texts.counts)
    located = np.zeros(len(starts), dtype=bool)
    located[np.searchsorted(starts, np.array(found, dtype=np.int64))] = True
    return located


def _stretches(texts: Texts, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Row, code, first window and window codes of each stretch that a recurring phrase stands for."""
    located = _located(automaton, texts)
    holds = np.logical_or.reduceat(located, np.cumsum(texts.counts) - texts.counts)
    located, texts = located[np.repeat(holds, texts.counts)], texts.only(holds)
    _, firsts, chosen = _chosen(texts)
    hits = located[chosen]
    firsts, chosen = firsts[hits], chosen[hits]
    codes = windows(texts.hashes, np.array([len(texts.hashes)]), WIDTH)[0][firsts]
    cuts = np.flatnonzero((np.diff(firsts) > 1) | (np.diff(chosen) != 0)) + 1
    bounds = np.unique(np.concatenate([[0], cuts, [len(firsts)]]))
    begins, ends = bounds[:-1], bounds[1:]
    # The first and the last window together hold all words of a stretch.
    both = codes[begins] * np.uint64(3) + codes[ends - 1] * np.uint64(5)
    stretches = mix(both + (ends - begins).astype(np.uint64)).view(np.int64)
    owners = np.searchsorted(np.cumsum(texts.counts), firsts[begins], side="right")
    starts = firsts[begins] - (np.cumsum(texts.counts) - texts.counts)[owners]
    return texts.rows[owners], stretches, starts, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(codes.view(np.int64)))


def _stretch_batches(batches):
    """Locate each shard's phrases in its documents; the phrases come before the documents."""
    shard, phrases, automaton = None, set(), None
    for batch in batches:
        shards = batch.column(0).to_numpy()
        bounds = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        for begin, end in pairwise(bounds if len(shards) else []):
            part = batch.slice(begin, end - begin)
            if shards[begin] != shard:
                shard, phrases, automaton = shards[begin], set(), None
            phrases.update(part.column(1).drop_null().to_pylist())
            documents = part.filter(part.column(2).is_valid())
            if not phrases or not len(documents):
                continue
            automaton = automaton or _automaton(phrases)
            for texts in _long_texts(documents.column(3)):
                rows, stretches, starts, members = _stretches(texts, automaton)
                yield pa.RecordBatch.from_arrays(
                    [documents.column(2).take(pa.array(rows)), pa.array(stretches), pa.array(starts, pa.int32()), members],
                    names=["id", "stretch", "start", "members"],
                )


def _with_owner(rows: DataFrame, key: str) -> DataFrame:
    """Rows with ``owner``, the smallest id that has their key, or NULL when no other id has it.

    A key that very many documents share is spread over ``SALTS`` tasks.
    """
    shared = rows.groupBy(key).agg(F.min("id").alias("owner"), F.max("id").alias("last")).where("owner < last").select(
        key, "owner", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
    )
    return rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")).join(shared, [key, "salt"], "left").drop("salt")


def _repeated_windows(texts: DataFrame) -> DataFrame:
    """Runs of window starts, by document, whose words occur in a document with a smaller id."""
    shards = texts.count() // SHARD_ROWS + 1
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    dealt = texts.where("id IS NOT NULL").select(shard.alias("shard"), F.lit(None).cast("binary").alias("phrase"), "id", "text")
    chosen = texts.where("id IS NOT NULL").mapInArrow(_phrase_batches, "id long, code long, phrase binary")
    # A phrase keeps one number for each shard that chose it, however many documents did.
    confirmed = chosen.groupBy("code").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min("phrase").alias("phrase"), F.collect_set(shard).alias("shards")
    ).where("low < high")
    phrases = confirmed.select(F.explode("shards").alias("shard"), "phrase", F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("text"))
    stretches = checkpoint_columns(
        phrases.unionByName(dealt).repartition("shard").sortWithinPartitions("shard", F.col("phrase").isNull())
        .mapInArrow(_stretch_batches, "id long, stretch long, start int, members array<long>")
    )
    owned = checkpoint_columns(_with_owner(stretches, "stretch"))
    whole = owned.where("id > owner").select("id", "start", F.size("members").alias("count"))
    single = owned.where("owner IS NULL OR id = owner").select("id", F.col("start").alias("from"), F.posexplode("members").alias("place", "member")).select(
        "id", (F.col("from") + F.col("place")).alias("start"), "member"
    )
    parts = _with_owner(single, "member").where("id > owner").select("id", "start", F.lit(1).alias("count"))
    return whole.unionByName(parts)


def _removal_batches(batches):
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            words = (text or "").encode().split()
            kept = words
            if runs:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for run in runs:
                    edges[run["start"]] += 1
                    edges[run["start"] + run["count"] + WIDTH - 1] -= 1
                kept = list(compress(words, (np.cumsum(edges[:-1]) <= 0).tolist()))
            counts.append(len(words))
            removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop every word of a 50-word window that also occurs in a document with a smaller id.

    Windows are judged on the texts as given.  Returns one row per input row: the
    id column, ``n_words``, ``n_removed`` and ``kept_text`` (the words left, joined by
    one space).  NULL texts have no words.  Rows without an id lose nothing, and
    rows that share an id lose what any of them repeats at the same place.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    runs = checkpoint(_repeated_windows(texts).groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("runs")))
    return texts.join(runs, "id", "left").select("id", "text", "runs").mapInArrow(
        _removal_batches, "id long, n_words long, n_removed long, kept_text string"
    ).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents keep when passages from earlier ones are removed."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
