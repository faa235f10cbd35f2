"""Exact top-k search by inner product.

Vectors are rotated so that most of their length lies in the first components
and are packed into blocks in order of falling length.  The block of longest
vectors gives every query a score to beat.  Elsewhere the product over the
first components plus the largest possible rest (Cauchy-Schwarz) rules vectors
out, and only those left are scored in full, in whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.session import ensure_checkpoint_dir
from citaflow.sources.tables import read_table

#: Vector components are scaled by this and rounded down.
SCALE = 256
#: Vectors of a block; a task compares one block with one block of queries.
BLOCK = 4096
QUERY_BLOCK = 512
#: Components of the first partial sum.
HEAD = 16
#: Vectors with a larger component, scaled, don't take part in choosing the rotation.
LARGEST = 2.0**24
#: Scores beyond the range of a long count as its ends.
_RANGE = np.iinfo(np.int64)

_BLOCK_SCHEMA = "ids binary, vectors binary, longest double"


def _scaled_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Ids with scaled vectors and squared lengths, without vectors that take no part."""
    scaled = F.transform(vector_column, lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    valid = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (
        table.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).where(valid)
        .select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector")).withColumn("length", length)
    )


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < counts[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def _gram_batches(batches, width: int):
    total = np.zeros((width, width))
    for batch in batches:
        rows = _matrix(batch.column(0), width)
        total += rows.T @ rows
    yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(total.ravel())], names=["place", "value"])


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all vectors, from their summed outer products."""
    ordinary = vectors.where(F.forall("vector", lambda x: F.abs(x) < LARGEST)).select("vector")
    sums = ordinary.mapInArrow(lambda batches: _gram_batches(batches, width), "place long, value double")
    gram = np.zeros(width * width)
    for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
        gram[row["place"]] = row["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1].copy()


def _pack_batches(batches, width: int, size: int):
    ids, rows = np.zeros(0, np.int64), np.zeros((0, width))
    for batch in batches:
        ids = np.concatenate([ids, batch.column(0).to_numpy()])
        rows = np.concatenate([rows, _matrix(batch.column(1), width)])
        while len(ids) >= size:
            yield _packed(ids[:size], rows[:size])
            ids, rows = ids[size:], rows[size:]
    if len(ids):
        yield _packed(ids, rows)


def _packed(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    longest = float(np.sqrt((rows * rows).sum(axis=1).max()))
    columns = [[ids.tobytes()], [rows.tobytes()], [longest]]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["ids", "vectors", "longest"])


def _unpacked(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(vectors).reshape(len(ids), -1)


def _best(query: tuple, candidates: tuple, beaten: np.ndarray, rotation: np.ndarray, k: int):
    """For each query its best k candidates of a block that can reach its score to beat."""
    (query_ids, queries), (ids, vectors) = query, candidates
    turned, others = queries @ rotation, vectors @ rotation
    rest = np.sqrt((turned[:, HEAD:] ** 2).sum(axis=1))[:, None] * np.sqrt((others[:, HEAD:] ** 2).sum(axis=1))
    bound = turned[:, :HEAD] @ others[:, :HEAD].T + rest
    # Rounding errors are far smaller than this share of the lengths; a bound that overflows rules nothing out.
    bound += 1e-9 * np.sqrt((queries**2).sum(axis=1))[:, None] * np.sqrt((vectors**2).sum(axis=1)) + 1
    possible = ~(bound < (beaten - 1e-9 * np.abs(beaten))[:, None]) & (query_ids[:, None] != ids)
    for place in np.flatnonzero(possible.any(axis=1)):
        left = np.flatnonzero(possible[place])
        scores = _exact_scores(vectors[left], queries[place])
        if len(left) > k:
            near = scores >= np.partition(scores, -k)[-k]
            left, scores = left[near], scores[near]
        order = np.lexsort((ids[left], -scores))[:k]
        yield place, ids[left[order]], scores[order]


def _exact_scores(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the narrowest type that adds them up exactly."""
    largest = np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * vectors.shape[1]
    if largest < 2**53:
        return (vectors @ query).astype(np.int64)
    if largest < 2**62:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    wide = [int(x) for x in query]
    sums = (sum(int(x) * y for x, y in zip(row, wide, strict=True)) for row in vectors)
    return np.array([min(max(total, _RANGE.min), _RANGE.max) for total in sums], dtype=np.int64)


def _first_batches(batches, rotation: np.ndarray, k: int):
    """Give each query of a block the k-th best score in the block of longest vectors.

    ``needed`` is the length that a vector must have to reach the score of any query.
    """
    for batch in batches:
        beaten, needed = [], []
        for row in batch.to_pylist():
            query = _unpacked(row["ids"], row["vectors"])
            scores = np.full(len(query[0]), -np.inf)
            for place, _, found in _best(query, _unpacked(row["other_ids"], row["other_vectors"]), scores.copy(), rotation, k):
                if len(found) == k:
                    scores[place] = found[-1]
            beaten.append(scores.tobytes())
            lengths = np.sqrt((query[1] ** 2).sum(axis=1))
            needed.append(float(np.nan_to_num(((scores - 1) / np.maximum(lengths, 1)).min(), nan=-np.inf)) * (1 - 1e-6))
        columns = [batch.column(0), batch.column(1), pa.array(beaten, pa.binary()), pa.array(needed, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["ids", "vectors", "beaten", "needed"])


def _score_batches(batches, rotation: np.ndarray, k: int):
    for batch in batches:
        for row in batch.to_pylist():
            query, beaten = _unpacked(row["ids"], row["vectors"]), np.frombuffer(row["beaten"])
            found = list(_best(query, _unpacked(row["other_ids"], row["other_vectors"]), beaten, rotation, k))
            if found:
                owners = np.repeat(query[0][[place for place, _, _ in found]], [len(ids) for _, ids, _ in found])
                columns = [owners, np.concatenate([ids for _, ids, _ in found]), np.concatenate([scores for *_, scores in found])]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["query_id", "vec_id", "score"])


def top_inner_products(
    table: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query vector.

    Components x count as floor(256 * x), so that scores are whole numbers.
    Queries are the rows where ``is_query`` holds; rows with the query's own id are
    no candidates.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id.  A vector takes no part if it or its id is NULL, or if a
    component is NULL or not finite.  Shorter vectors count as filled up with zeros.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    vectors = _scaled_vectors(table, id_column, vector_column)
    sizes = vectors.agg(F.max(F.size("vector")).alias("width"), F.count("*").alias("rows")).first()
    width = max(sizes["width"] or 0, 1)
    rotation = _rotation(vectors, width)

    def blocks(rows: DataFrame, size: int) -> DataFrame:
        ordered = rows.repartitionByRange(F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
        # A task packs several blocks, so that few are only partly filled.
        ordered = ordered.coalesce(sizes["rows"] // (4 * size) + 1)
        return ordered.select("id", "vector").mapInArrow(lambda batches: _pack_batches(batches, width, size), _BLOCK_SCHEMA).checkpoint()

    candidates = blocks(vectors, BLOCK).toDF("other_ids", "other_vectors", "other_longest")
    wanted = table.where(is_query)
    queries = blocks(_scaled_vectors(wanted, id_column, vector_column), QUERY_BLOCK).select("ids", "vectors")
    longest = candidates.orderBy(F.desc("other_longest")).limit(1)
    aimed = queries.crossJoin(longest).mapInArrow(
        lambda batches: _first_batches(batches, rotation, k), "ids binary, vectors binary, beaten binary, needed double"
    ).checkpoint()
    # Blocks whose longest vector is too short for every query never leave the join.
    scored = aimed.join(candidates, F.col("other_longest") >= F.col("needed")).mapInArrow(
        lambda batches: _score_batches(batches, rotation, k), "query_id long, vec_id long, score long"
    )
    rank = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best partners of every fiftieth embedding among all others."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
