"""Find and mask email addresses, IP addresses, card numbers and phone numbers.

Patterns find the regular cases.  A character-level tagger, trained on what the
patterns find in a sample, adds those that they miss, such as numbers that run
into each other.  Every kind contains a digit or an ``@``, so the tagger reads
overlapping windows around these characters and no others.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.llm.span_tagger import WINDOW, Tagger, best_tags, character_classes, train_tagger
from citaflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Windows that the tagger is trained on, at most: with a find of each kind, and without any find.
FIND_WINDOWS = 200
OTHER_WINDOWS = 700
#: Characters read before and after a digit or an @.
MARGIN = 24
STEP = WINDOW // 2

_LOCAL_LETTER = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the start of a run of digits, so long runs take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNAL = re.compile(r"[0-9@]+")
#: Numbers in groups, which may be phone numbers that the patterns miss.
_GROUPED = re.compile(r"[0-9]++(?:[\x20().-]++[0-9]++)+")


class Span(NamedTuple):
    """A find in a text, in characters; ``end`` is exclusive."""

    start: int
    kind: int
    end: int


def _digits(text: str) -> list[int]:
    return [ord(letter) - 48 for letter in text if "0" <= letter <= "9"]


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return len(parts) == 4 and all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_card(text: str) -> bool:
    digits = _digits(text)
    doubled = [digit * 2 - 9 * (digit > 4) for digit in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from each @ so that long words take linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_LETTER.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            yield Span(start, 0, domain.end())
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and then kind; matches that fail their check are dropped."""
    if not _SIGNAL.search(text):
        return []
    found = list(_emails(text))
    for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
        found += [Span(match.start(), kind, match.end()) for match in pattern.finditer(text) if check(match[0])]
    return sorted(found)


def _windows(text: str) -> Iterator[int]:
    """Starts of overlapping windows around all digits and @ signs."""
    covered = 0
    for match in _SIGNAL.finditer(text):
        start = max(match.start() - MARGIN, covered - STEP, 0)
        while covered < match.end() + MARGIN and start < len(text):
            yield start
            covered = start + WINDOW
            start += STEP


def _has_doubtful_number(text: str, spans: list[Span]) -> bool:
    """Whether the text has a number outside the spans that may be a phone number."""
    return any(
        _is_phone(match[0]) and not any(span.start < match.end() and match.start() < span.end for span in spans)
        for match in _GROUPED.finditer(text)
    )


def _examples(text: str) -> Iterator[tuple[str, list[Span]]]:
    """Windows of a text with the spans inside; every find is in one of them, cut off if it is longer."""
    spans = pattern_spans(text)
    missing = set(spans)
    for start in _windows(text):
        inside = [span for span in spans if start <= span.start and span.end <= start + WINDOW]
        missing.difference_update(inside)
        if inside or not any(span.start < start + WINDOW and span.end > start for span in spans):
            yield text[start : start + WINDOW], [Span(span.start - start, span.kind, span.end - start) for span in inside]
    for span in sorted(missing):
        start = max(span.start - max(WINDOW - (span.end - span.start), 0) // 2, 0)
        yield text[start : start + WINDOW], [Span(span.start - start, span.kind, min(span.end - start, WINDOW))]


def _labelled_batches(batches):
    """One task's training examples: the first by hash for each place in a kind's quota.

    A hash of the window's text gives its place and rank, so the choice depends on
    neither the order of the texts nor how often one repeats.  Windows with a
    doubtful number come last, and never teach that there is no find.
    """
    chosen: dict[tuple[int, int], tuple[bool, int, str, list[int]]] = {}
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for window, spans in _examples(text or ""):
                code = zlib.crc32(window.encode("utf-8", "surrogatepass"))
                doubtful = None
                for kind in {span.kind for span in spans} or {len(KINDS)}:
                    rank, slot = divmod(code, FIND_WINDOWS if spans else OTHER_WINDOWS)
                    best = chosen.get((kind, slot))
                    if best and best[:2] < (False, rank):
                        continue
                    doubtful = _has_doubtful_number(window, spans) if doubtful is None else doubtful
                    example = (doubtful, rank, window, [value for span in spans for value in span])
                    if (spans or not doubtful) and (best is None or example < best):
                        chosen[kind, slot] = example
    rows = [{"kind": kind, "slot": slot, "example": dict(zip(("doubtful", "rank", "text", "labels"), example, strict=True))} for (kind, slot), example in chosen.items()]
    yield pa.RecordBatch.from_pylist(rows, schema=_EXAMPLE_SCHEMA)


_EXAMPLE = "struct<doubtful: boolean, rank: long, text: string, labels: array<int>>"
_EXAMPLE_SCHEMA = pa.schema([
    ("kind", pa.int32()), ("slot", pa.int32()),
    ("example", pa.struct([("doubtful", pa.bool_()), ("rank", pa.int64()), ("text", pa.string()), ("labels", pa.list_(pa.int32()))])),
])


def _joined_examples(examples: list, seed: int = 2) -> Iterator[tuple[str, list[Span]]]:
    """The examples, and others where a second find follows the first closely."""
    rng = np.random.default_rng(seed)
    pieces = [(text[span.start : span.end], span.kind) for text, spans in examples for span in spans]
    for text, spans in examples:
        yield text, spans
        if spans:
            span, (other, kind) = spans[0], pieces[rng.integers(len(pieces))]
            end = span.end + 1 + len(other)
            yield text[: span.end] + " " + other + text[span.end :], [span, Span(span.end + 1, kind, end)]


def train_on_patterns(documents: DataFrame, text_column: str = "text") -> Tagger | None:
    """Train the tagger on windows chosen from all texts; None if the patterns find nothing in any text.

    Each kind has a quota of ``FIND_WINDOWS`` windows, and those without a find one
    of ``OTHER_WINDOWS``.
    """
    texts = documents.select(F.col(text_column).cast("string").alias("text")).where(F.col("text").rlike("[0-9@]"))
    candidates = texts.mapInArrow(_labelled_batches, f"kind int, slot int, example {_EXAMPLE}")
    rows = candidates.groupBy("kind", "slot").agg(F.min("example").alias("example")).select("example.text", "example.labels").distinct().collect()
    examples = [(row.text, [Span(*row.labels[place : place + 3]) for place in range(0, len(row.labels), 3)]) for row in sorted(rows)]
    if not any(spans for _, spans in examples):
        return None
    codes, tags = [], []
    for text, spans in _joined_examples(examples):
        line = np.zeros(max(len(text), WINDOW), dtype=np.int64)
        for span in spans:
            line[span.start : span.end] = 2 * span.kind + 2
            line[span.start] = 2 * span.kind + 1
        codes.append(_padded(character_classes(text[:WINDOW])))
        tags.append(line[:WINDOW])
    return train_tagger(np.array(codes), np.array(tags), 2 * len(KINDS) + 1)


def _padded(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, (0, WINDOW - len(codes)))


def _tagged_spans(tags: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of each beginning with its insides."""
    for start in np.flatnonzero(tags % 2 == 1).tolist():
        inside, end = tags[start] + 1, start + 1
        while end < len(tags) and tags[end] == inside:
            end += 1
        yield start, int(tags[start]) // 2, end


def _is_plausible(kind: int, text: str) -> bool:
    if kind == 0:
        return "@" in text[1:-1] and not re.search(r"\s", text)
    if kind == 3 and text.isdigit():
        return False
    return (_is_ip, _is_card, _is_phone)[kind - 1](text) and not re.search(r"[A-Za-z]", text)


def added_spans(texts: list[str], found: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds beside the given spans of each text.

    Overlapping windows may disagree; of clashing spans the one nearest to the
    middle of its window stays.
    """
    places = [(row, start) for row, text in enumerate(texts) for start in _windows(text)]
    proposals: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for first in range(0, len(places), 4096):
        part = places[first : first + 4096]
        codes = np.array([_padded(character_classes(texts[row][start : start + WINDOW])) for row, start in part])
        for (row, start), tags in zip(part, best_tags(tagger, codes), strict=True):
            for begin, kind, end in _tagged_spans(tags) if tags.any() else ():
                span = Span(start + begin, kind, min(start + end, len(texts[row])))
                if _is_plausible(kind, texts[row][span.start : span.end]):
                    proposals[row].append((abs(begin + end - WINDOW), span))
    result = []
    for known, proposed in zip(found, proposals, strict=True):
        taken: list[Span] = []
        for _, span in sorted(proposed):
            if all(span.end <= other.start or other.end <= span.start for other in (*known, *taken)):
                taken.append(span)
        result.append(sorted(taken))
    return result


def _spans_of(column: pa.Array, tagger: Tagger | None) -> Iterator[tuple[str | None, list[Span], list[Span]]]:
    """Text, pattern spans and added spans of each row."""
    for first in range(0, len(column), 500):
        texts = column.slice(first, 500).to_pylist()
        found = [pattern_spans(text or "") for text in texts]
        more = added_spans([text or "" for text in texts], found, tagger) if tagger else [[] for _ in texts]
        yield from zip(texts, found, more, strict=True)


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _find_batches(batches, tagger: Tagger | None):
    def listed(spans):
        return [{"kind": KINDS[span.kind], "start": span.start, "end": span.end} for span in spans]

    for batch in batches:
        rows = [(listed(found), listed(sorted(found + more))) for _, found, more in _spans_of(batch.column(1), tagger)]
        columns = [pa.array([row[place] for row in rows], _SPAN_TYPE) for place in range(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["id", "base", "spans"])


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: the id column, ``base`` (what the patterns
    find) and ``spans`` (with the tagger's additions), both arrays of kind, start
    and exclusive end in characters, by start.  NULL and empty texts have none.
    """
    tagger = train_on_patterns(documents, text_column)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: _find_batches(batches, tagger), f"id {kind}, base {_SPANS}, spans {_SPANS}")
    return found.withColumnRenamed("id", id_column)


def _masked(text: str | None, spans: list[Span]) -> str | None:
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done : span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return text if not spans else "".join([*parts, text[done:]])


def _mask_batches(batches, tagger: Tagger | None, place: int):
    for batch in batches:
        texts = [_masked(text, sorted(found + more)) for text, found, more in _spans_of(batch.column(place), tagger)]
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with each find replaced by its kind, such as ``<email>``; columns stay as given."""
    tagger, place = train_on_patterns(documents, text_column), documents.columns.index(text_column)
    return documents.mapInArrow(lambda batches: _mask_batches(batches, tagger, place), documents.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
