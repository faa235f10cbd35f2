"""Near-duplicate documents by fast similarity sketches, banding and exact verification.

1. Each text becomes its set of hashed word runs and a similarity sketch.
   Texts with equal sets are one *variant*, stood for by its smallest id.
2. Bands of sketch coordinates put variants into buckets.  Every member of a
   bucket is compared with the bucket's smallest id on the full sets.
3. Members of a bucket that are still unconnected are compared with each other:
   sketches first, so that only pairs within reach of the limit come to the
   exact comparison.  So no link is lost in a bucket of any size, and a group
   of thousands of copies never turns into all its pairs.

With 40 bands of 6 coordinates a pair at similarity 0.8 shares a bucket with
probability 1 - 5e-6, and the sketch test of step 3 passes it with probability
over 1 - 1e-6.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.sketches import sketch_sets
from citaflow.llm.word_hashes import find_words, text_slices, windows
from citaflow.operators.components import connected_components
from citaflow.session import checkpoint
from citaflow.sources.tables import read_table

BANDS = 40
BAND_WIDTH = 6
#: Twice as many coordinates as the bands use, for a closer estimate of similarity.
COORDINATES = 2 * BANDS * BAND_WIDTH
#: Standard deviations below the limit at which the sketches alone rule a pair out.
SLACK = 4.75
#: Members of a large bucket that are compared as one block.
BLOCK = 512


def _shingle_sets(column: pa.Array, width: int) -> Iterator[list[np.ndarray]]:
    """Sorted distinct hashed word runs of each text, slice by slice."""
    for _, data, bounds in text_slices(column):
        words = find_words(data, bounds, lower=True)
        hashes, runs = windows(words.hashes, words.counts, width)
        sets = [np.unique(part) for part in np.split(hashes, np.cumsum(runs)[:-1])]
        begins = np.cumsum(words.counts) - words.counts
        for row in np.flatnonzero((words.counts > 0) & (words.counts < width)):
            count = int(words.counts[row])
            own = words.hashes[begins[row] : begins[row] + count]
            sets[row] = windows(own, np.array([count]), count)[0]
        yield sets


def _sketch_batches(batches, width: int):
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for sets in _shingle_sets(batch.column(1), width):
            counts = np.array([len(one) for one in sets])
            rows = sketch_sets(np.concatenate(sets), counts, COORDINATES)
            # One byte of a coordinate's value is enough to tell coordinates apart.
            rows = (rows & np.uint64(0xFF)).astype(np.uint8)
            sizes.extend(counts.tolist())
            for one, row in zip(sets, rows, strict=True):
                filled = len(one) > 0
                digests.append(hashlib.blake2b(one, digest_size=16).digest() if filled else None)
                sketches.append(row.tobytes() if filled else None)
        yield pa.record_batch(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            names=["id", "n_shingles", "digest", "sketch"],
        )


def _set_batches(batches, width: int):
    for batch in batches:
        first = 0
        for sets in _shingle_sets(batch.column(1), width):
            ids = batch.column(0).slice(first, len(sets))
            first += len(sets)
            yield pa.record_batch([ids, pa.array([one.tobytes() for one in sets], pa.binary())], names=["id", "members"])


def _linked_batches(batches, percent: int):
    for batch in batches:
        linked = []
        for one, other in zip(batch.column(2), batch.column(3), strict=True):
            one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            common = len(np.intersect1d(one, other, assume_unique=True))
            linked.append(100 * common >= percent * (len(one) + len(other) - common))
        yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["one", "other"]).filter(pa.array(linked, pa.bool_()))


def _close_pairs(ids, roots, sketches, guests, strays, band, least):
    """Pairs of a guest and a host, from different components, whose sketches agree enough."""
    for row in np.flatnonzero(guests):
        # Two strays are each other's guest and host; take them once.
        others = np.flatnonzero(~guests & (roots != roots[row]) & (~strays | (ids > ids[row])))
        if not len(others):
            continue
        agree = sketches[others] == sketches[row]
        others, agree = others[close := agree.sum(axis=1) >= least], agree[close]
        # A pair that also shares an earlier band is compared there.
        earlier = agree[:, : band * BAND_WIDTH].reshape(len(others), band, BAND_WIDTH).all(axis=2).any(axis=1)
        for other in others[~earlier]:
            yield ids[row], ids[other]


def _compare_members(batches, least: int):
    """Compare the members of each bucket part; rows of a part follow each other."""
    rest = None
    for batch in chain(batches, [None]):
        table = [part for part in (rest, batch) if part is not None]
        if not table:
            return
        table = pa.Table.from_batches(table).combine_chunks()
        keys = table.select(["bucket", "host_block", "guest_block"])
        parts = np.stack([keys.column(place).to_numpy() for place in range(3)], axis=1)
        cuts = np.flatnonzero((parts[1:] != parts[:-1]).any(axis=1)) + 1
        cuts = [0, *cuts.tolist(), len(parts)]
        if batch is not None:  # the last part may go on in the next batch
            rest = table.slice(cuts[-2]).to_batches()[0]
            cuts = cuts[:-1]
        ids, roots = table["id"].to_numpy(), table["root"].to_numpy()
        guests, strays = (table[name].to_numpy() for name in ("guest", "stray"))
        bands = table["band"].to_numpy()
        found = []
        for first, last in zip(cuts[:-1], cuts[1:], strict=True):
            packed = b"".join(table["sketch"].slice(first, last - first).to_pylist())
            found.extend(_close_pairs(
                ids[first:last], roots[first:last], np.frombuffer(packed, np.uint8).reshape(-1, COORDINATES),
                guests[first:last], strays[first:last], int(bands[first]), least,
            ))
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["one", "other"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    def side(name):
        return sets.select(F.col("id").alias(name), F.col("members").alias(f"{name}_members"))

    return (
        pairs.join(side("one"), "one").join(side("other"), "other")
        .select("one", "other", "one_members", "other_members")
        .mapInArrow(lambda batches: _linked_batches(batches, percent), "one long, other long")
    )


def _unconnected_pairs(members: DataFrame, variants: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs within a bucket that no link connects so far and whose sketches are close.

    Members outside a bucket's largest component are its strays.  Only they look
    for partners: blocks of them, as guests, meet blocks of all members.  So a
    bucket of copies with a few strays takes time in proportion to its size.
    """
    limit = percent / 100
    least = int(COORDINATES * limit - SLACK * (COORDINATES * limit * (1 - limit)) ** 0.5)
    rooted = members.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    split = (
        rooted.groupBy("bucket", "root").agg(F.count("*").alias("size"))
        .groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("largest"), F.sum("size").alias("size"))
        .where("size > largest.size").select(
            "bucket", F.col("largest.root").alias("main"), F.ceil(F.col("size") / BLOCK).cast("int").alias("host_blocks"),
            F.ceil((F.col("size") - F.col("largest.size")) / BLOCK).cast("int").alias("guest_blocks"),
        )
    )
    placed = rooted.join(split, "bucket").join(variants.select("id", "sketch"), "id").withColumn("stray", F.col("root") != F.col("main"))

    def meeting(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks")).cast("int")
        return rows.withColumn(f"{own}_block", block).withColumn(
            f"{other}_block", F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1))
        ).select("bucket", "host_block", "guest_block", F.lit(own == "guest").alias("guest"), "stray", "band", "id", "root", "sketch")

    part = ["bucket", "host_block", "guest_block"]
    return (
        meeting(placed, "host", "guest").unionByName(meeting(placed.where("stray"), "guest", "host"))
        .repartition(*part).sortWithinPartitions(*part)
        .mapInArrow(lambda batches: _compare_members(batches, least), "one long, other long").distinct()
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose word-run sets have a Jaccard similarity of ``percent`` or more.

    Texts are lower-cased (A-Z) and cut into words; a document's set holds its
    distinct runs of ``width`` words, or the whole sequence if it is shorter.
    Returns one row per input row: the id column, ``n_shingles`` (size of the
    set), ``component_id`` (smallest id reachable over links, its own included)
    and ``kept`` (whether it is that document).  NULL and wordless texts have an
    empty set and are linked with nothing; a NULL id takes part in no link and
    gets a NULL component.  Repeated rows stay repeated rows of one document.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = checkpoint(texts.mapInArrow(
        lambda batches: _sketch_batches(batches, width), "id long, n_shingles long, digest binary, sketch binary"
    ))
    variants = checkpoint(
        sketched.where("id IS NOT NULL AND digest IS NOT NULL")
        .groupBy("digest").agg(F.min(F.struct("id", "sketch")).alias("first"))
        .select("digest", "first.id", "first.sketch")
    )
    banded = variants.select("id", "sketch", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band")).select(
        "id", "band", F.expr(f"xxhash64(band, substring(sketch, band * {BAND_WIDTH} + 1, {BAND_WIDTH}))").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    members = checkpoint(banded.join(shared.select("bucket", "first"), "bucket"))
    sets = checkpoint(texts.join(members.select("id").distinct(), "id").mapInArrow(
        lambda batches: _set_batches(batches, width), "id long, members binary"
    ))
    stars = members.where("id <> first").select(F.col("first").alias("one"), F.col("id").alias("other")).distinct()
    links = checkpoint(_verified(stars, sets, percent))
    roots = connected_components(links)
    more = _verified(_unconnected_pairs(members, variants, roots, percent), sets, percent)
    roots = connected_components(more.unionByName(roots.toDF("one", "other")))
    found = variants.select("digest", F.col("id").alias("node")).join(roots, "node", "left").select(
        "digest", F.coalesce("root", "node").alias("root")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return sketched.select("id", "n_shingles", "digest").join(found, "digest", "left").select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents without their near duplicates: the smallest id of each group stays.

    Columns are as given.  Of rows with the same id the first by its columns, in
    their order, stays; rows without an id stay as they are.
    """
    kept = near_duplicates(documents, id_column, text_column).where("kept").select(id_column).distinct()
    named = documents.where(F.col(id_column).isNotNull()).join(kept, id_column, "left_semi")
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    first = named.groupBy(F.col(id_column).alias("id")).agg(F.min(row).alias("row")).select("row.*")
    return first.unionByName(documents.where(F.col(id_column).isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=4)
