"""Byte-level BPE encoding and decoding on numpy matrices.

The distinct pieces of many texts are encoded together.  Pieces of similar
length form a padded matrix with one row per piece.  In each round every row
merges its leftmost pair of the lowest rank, pairs being looked up in a hash
table held in arrays, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.word_hashes import text_slices
from citaflow.sources.tables import read_table

#: Contractions, letters, digits, other characters, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Matrix widths; longer pieces merge over a heap, in time that grows evenly with length.
WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128)
NO_RANK = np.int32(2**31 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary(NamedTuple):
    """Token bytes end to end with their bounds, and the hashed table of pairs that merge."""

    data: np.ndarray
    bounds: np.ndarray
    byte_tokens: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    longest_probe: int

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Token that each pair merges to, which is also its rank; ``NO_RANK`` if none."""
        wanted = (left.astype(np.int64) << 32) | right
        ranks = np.full(wanted.shape, NO_RANK, dtype=np.int32)
        mask = len(self.pairs) - 1
        slots = _slots(wanted, mask)
        for _ in range(self.longest_probe):
            found = self.pairs[slots] == wanted
            ranks[found] = self.merged[slots[found]]
            slots = (slots + 1) & mask
        ranks[(left < 0) | (right < 0)] = NO_RANK
        return ranks


def _slots(pairs: np.ndarray, mask: int) -> np.ndarray:
    return ((pairs.astype(np.uint64) * _FACTOR) >> np.uint64(40)).astype(np.int64) & mask


def load_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must be consecutive numbers from 0")
    merges = {
        (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
        for token, rank in ranks.items() for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    }
    size = 1 << (4 * len(merges)).bit_length()
    table, merged = np.full(size, -1, dtype=np.int64), np.zeros(size, dtype=np.int32)
    keys = np.fromiter(merges, dtype=np.int64, count=len(merges))
    longest = 1
    for pair, slot in zip(keys.tolist(), _slots(keys, size - 1).tolist(), strict=True):
        probe = 1
        while table[slot] >= 0:
            slot, probe = (slot + 1) & (size - 1), probe + 1
        table[slot], merged[slot], longest = pair, merges[pair], max(longest, probe)
    bounds = np.concatenate([[0], np.cumsum([len(token) for token in tokens])])
    byte_tokens = np.array([ranks[bytes([value])] for value in range(256)], dtype=np.int32)
    return Vocabulary(np.frombuffer(b"".join(tokens), np.uint8), bounds, byte_tokens, table, merged, longest)


def _merge_rows(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row of a matrix padded with -1; returns the tokens and their number by row."""
    result, columns = tokens.copy(), np.arange(tokens.shape[1])
    rows = np.arange(len(tokens))
    ranks = vocabulary.merge_ranks(tokens[:, :-1], tokens[:, 1:])
    while len(rows):
        place = ranks.argmin(axis=1)
        every = np.arange(len(rows))
        best = ranks[every, place]
        done = best == NO_RANK
        if done.any():
            result[rows[done]] = tokens[done]
            going = ~done
            rows, tokens, ranks, place, best = rows[going], tokens[going], ranks[going], place[going], best[going]
            every = np.arange(len(rows))
            if not len(rows):
                break
        # Close the gap that the right half of the merged pair leaves.
        source = np.minimum(columns + (columns > place[:, None]), len(columns) - 1)
        tokens = np.take_along_axis(tokens, source, axis=1)
        tokens[:, -1] = -1
        tokens[every, place] = best
        ranks = np.take_along_axis(ranks, np.minimum(source[:, :-1], len(columns) - 2), axis=1)
        ranks[:, -1] = NO_RANK
        last = len(columns) - 2
        right = np.minimum(place, last)
        ranks[every, right] = vocabulary.merge_ranks(tokens[every, right], tokens[every, right + 1])
        left = np.flatnonzero(place > 0)
        before = place[left] - 1
        ranks[left, before] = vocabulary.merge_ranks(tokens[left, before], tokens[left, before + 1])
    return result, (result >= 0).sum(axis=1)


def _merge_long(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """The same merges for one long piece: pairs wait in a heap by rank and place."""
    after = [*range(1, len(tokens)), -1]
    before = list(range(-1, len(tokens) - 1))
    known: dict[tuple[int, int], int] = {}

    def rank(place: int) -> int:
        pair = tokens[place], tokens[after[place]]
        if pair not in known:
            known[pair] = int(vocabulary.merge_ranks(np.array([pair[0]]), np.array([pair[1]]))[0])
        return known[pair]

    heap = [(rank(place), place) for place in range(len(tokens) - 1)]
    heapq.heapify(heap)
    while heap:
        best, place = heapq.heappop(heap)
        if best == NO_RANK:
            break
        if tokens[place] < 0 or after[place] < 0 or rank(place) != best:
            continue
        gone = after[place]
        tokens[place], tokens[gone], after[place] = best, -1, after[gone]
        if after[place] >= 0:
            before[after[place]] = place
            heapq.heappush(heap, (rank(place), place))
        if before[place] >= 0:
            heapq.heappush(heap, (rank(before[place]), before[place]))
    return [token for token in tokens if token >= 0]


def encode_pieces(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode each piece by itself; returns all tokens end to end and the bounds of each piece."""
    lengths = np.array([len(piece) for piece in pieces], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    first = vocabulary.byte_tokens[np.frombuffer(b"".join(pieces), np.uint8)]
    counts = np.zeros(len(pieces), dtype=np.int64)
    groups = []
    for low, width in zip((0, *WIDTHS), WIDTHS, strict=False):
        rows = np.flatnonzero((lengths > low) & (lengths <= width))
        if len(rows):
            columns = np.arange(width)
            inside = columns < lengths[rows, None]
            matrix = np.where(inside, first[np.where(inside, begins[rows, None] + columns, 0)], np.int32(-1))
            merged, counts[rows] = _merge_rows(matrix, vocabulary)
            groups.append((rows, merged[merged >= 0]))
    for row in np.flatnonzero(lengths > WIDTHS[-1]):
        tokens = _merge_long(first[begins[row] : begins[row] + lengths[row]].tolist(), vocabulary)
        counts[row] = len(tokens)
        groups.append((np.array([row]), np.array(tokens, dtype=np.int32)))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    result = np.empty(bounds[-1], dtype=np.int32)
    for rows, tokens in groups:
        result[_places(bounds[rows], counts[rows])] = tokens
    return result, bounds


def _places(begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indexes of several ranges, end to end."""
    return np.arange(counts.sum()) + np.repeat(begins - (np.cumsum(counts) - counts), counts)


def _encode_batches(batches, vocabulary: Vocabulary, pattern: str):
    split = regex.compile(pattern)
    for batch in batches:
        for first, data, bounds in text_slices(batch.column(1)):
            numbers: dict[str, int] = {}
            found, sizes = [], []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                before = len(found)
                found += [numbers.setdefault(piece, len(numbers)) for piece in split.findall(data[begin:end].tobytes().decode())]
                sizes.append(len(found) - before)
            tokens, cuts = encode_pieces([piece.encode() for piece in numbers], vocabulary)
            found = np.array(found, dtype=np.int64)
            counts = np.diff(cuts)[found]
            ends = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum(sizes)])]
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens[_places(cuts[found], counts)], pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(sizes)), tokens], names=["document", "tokens"])


def _decode_batches(batches, vocabulary: Vocabulary):
    lengths = np.diff(vocabulary.bounds)
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            tokens = part.column(1)
            values = tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            counts = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
            data = vocabulary.data[_places(vocabulary.bounds[values], lengths[values])].tobytes()
            ends = np.concatenate([[0], np.cumsum(lengths[values])])[counts].tolist()
            decoded = pa.array([data[begin:end] for begin, end in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=["document", "tokens", "decoded"])


def _document(documents: DataFrame, columns: list[str]) -> F.Column:
    return F.struct(*(F.col(f"`{name}`") for name in columns)).alias("document")


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, carried: list[str], text_column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokens of every whole text, without special tokens.

    Returns one row per input row: ``document`` (struct of the ``carried``
    columns) and ``tokens`` (array of ids).  NULL and empty texts have none.
    """
    rows = documents.select(_document(documents, carried), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["document"].dataType.simpleString()
    return rows.mapInArrow(lambda batches: _encode_batches(batches, vocabulary, pattern), f"document {kind}, tokens array<int>")


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes that the ``tokens`` of each row stand for."""
    kind = encoded.schema["document"].dataType.simpleString()
    return encoded.select("document", "tokens").mapInArrow(
        lambda batches: _decode_batches(batches, vocabulary), f"document {kind}, tokens array<int>, decoded binary"
    )


def default_vocabulary(folder: str | None = None) -> Vocabulary:
    """The multilingual vocabulary in ``folder``, or in the one that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, and digests of the texts decoded again."""
    vocabulary = default_vocabulary()
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary, ["doc_id"])
    return decode_tokens(encoded, vocabulary).select(
        "document.doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
