"""Find secrets in texts: assigned credentials, access keys, long hexadecimal keys and passwords.

Patterns find what has a fixed form.  Anything else that follows a credential word,
such as ``password is ...``, is judged by how many guesses it would take: the value
is divided into common words, dates, repeats, keyboard walks and single characters
in the cheapest way.  A cheap value is prose or a placeholder, a dear one a secret.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.session import checkpoint
from citaflow.sources.tables import read_table

KINDS = ("assign", "access", "hex", "value")
#: Decimal digits of the number of guesses from which a value counts as secret.
SECRET_GUESSES = 9.0
#: Words in the guesser's dictionary, the most widespread ones, and their lengths.
DICTIONARY_WORDS = 20_000
WORD_LENGTHS = (3, 16)

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_ASSIGNED_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Words that a value may follow, and how: after a sign, or after "is", "was" or a space.
_CONTEXT_WORDS = ("pass", "pwd", "secret", "token", "key", "credential", "login", "bearer", "pin")
_CONTEXT = re.compile(
    r"""(?i:\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|(?:api|access|private|secret)[\x20_-]?key|credentials?|login|bearer|pin))"""
    r"""["'`]?(?:\x20{0,3}(?::=|=>|->|[:=])\x20{0,3}|\x20(?i:is|was|to)\x20|\x20)["'`(\[]?([^\s"'`<>()\[\]]{6,})""",
    re.A,
)
_MARKUP_END = ".,;:!?"

_KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
_KEYS = {key: (row, place) for row, keys in enumerate(_KEY_ROWS) for place, key in enumerate(keys)}
#: Signs and digits written for letters.
_LETTERS = str.maketrans("430157@$!", "aeoistasi")
_DATE = re.compile(r"(?:19|20)[0-9]{2}(?:([-/.]?)[0-9]{1,2}\1[0-9]{1,2})?|[0-9]{1,2}([-/.]?)[0-9]{1,2}\2(?:19|20)[0-9]{2}")
#: Longer repeats count as several, which keeps long values in linear time.
_REPEAT = re.compile(r"(.{1,8}?)\1{1,40}", re.S)
#: Guesses for one character of each kind, as decimal digits.
_DIGIT, _LETTER, _SIGN = math.log10(10), math.log10(26), math.log10(33)
#: Guesses for a day of 150 years, and for where the next part begins.
_DAY, _NEXT_PART = math.log10(365 * 150), math.log10(2)


class Span(NamedTuple):
    """A find in a text, in characters; ``end`` is exclusive."""

    start: int
    kind: int
    end: int


def _near(one: str, other: str) -> bool:
    """Whether two keys are the same or next to each other."""
    places = _KEYS.get(one), _KEYS.get(other)
    return None not in places and all(abs(a - b) <= 1 for a, b in zip(*places))


def _parts(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, guesses) of each word, date, repeat and keyboard walk in a value."""
    lowered = "".join(letter.lower() if letter.isascii() else letter for letter in value)
    read = lowered.translate(_LETTERS)
    shortest, longest = WORD_LENGTHS
    for start in range(len(value)):
        for end in range(start + shortest, min(start + longest, len(value)) + 1):
            for letters, extra in ((lowered, 0.0), (read, 1.0)):
                if rank := ranks.get(letters[start:end]):
                    yield start, end, math.log10(rank + 1) + extra * _NEXT_PART + (value[start:end] != lowered[start:end]) * _NEXT_PART
                    break
        if date := _DATE.match(value, start):
            yield start, date.end(), _DAY
        if repeat := _REPEAT.match(value, start):
            yield start, repeat.end(), _single(repeat[1]) + math.log10(len(repeat[0]) / len(repeat[1]))
    start = 0
    while start < len(value):
        end = start + 1
        while end < len(value) and _near(lowered[end - 1], lowered[end]):
            end += 1
        if end - start >= 4:
            yield start, end, math.log10(len(_KEYS)) + math.log10(end - start) + 2 * _NEXT_PART
        start = end


def _single(letters: str) -> float:
    """Guesses when nothing but the kind of each character is known."""
    return sum(_DIGIT if "0" <= letter <= "9" else _LETTER if letter.isalpha() else _SIGN for letter in letters)


def guess_cost(value: str, ranks: dict[str, int]) -> float:
    """Decimal digits of the guesses that the cheapest division of ``value`` takes.

    ``ranks`` has the place of each common word, from 1.
    """
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _parts(value, ranks):
        ending.setdefault(end, []).append((start, cost + _NEXT_PART))
    costs = [0.0]
    for end in range(1, len(value) + 1):
        choices = [costs[start] + cost for start, cost in ending.get(end, ())]
        costs.append(min([costs[-1] + _single(value[end - 1]), *choices]))
    return costs[-1]


def pattern_spans(text: str, lowered: str) -> list[Span]:
    """What the patterns find, by start and then kind; matches that are too short are dropped."""
    found = []
    if any(word in lowered for word in _ASSIGNED_WORDS):
        found += [Span(match.start(), 0, match.end()) for match in _ASSIGN.finditer(text) if len(match[1]) >= 6]
    if "AKIA" in text:
        found += [Span(match.start(), 1, match.end()) for match in _ACCESS.finditer(text)]
    found += [Span(match.start(), 2, match.end()) for match in _HEX.finditer(text)]
    return sorted(found)


def value_spans(text: str, lowered: str, known: list[Span], ranks: dict[str, int]) -> Iterator[Span]:
    """Values after credential words, apart from the known spans, that are hard to guess.

    A value without any digit, or without any letter, is read as prose or a number.
    """
    if not any(word in lowered for word in _CONTEXT_WORDS):
        return
    place = 0
    while match := _CONTEXT.search(text, place):
        value = match[1].rstrip(_MARKUP_END)
        start, end = match.start(1), match.start(1) + len(value)
        # A plain word may itself be a credential word, as in "login password ...".
        place = start if value.isalpha() else max(end, start + 1)
        clashes = any(span.start < end and start < span.end for span in known)
        mixed = re.search("[0-9]", value) and re.search("[^\\W\\d_]", value)
        if not clashes and mixed and len(value) >= 6 and guess_cost(value, ranks) >= SECRET_GUESSES:
            yield Span(start, 3, end)


def common_words(documents: DataFrame, text_column: str = "text") -> dict[str, int]:
    """Rank of the words that occur in most texts, from 1; ties go by spelling.

    All texts count.  Words are first put in bands of about equal spread, so that
    little more than the first ``DICTIONARY_WORDS`` leave the cluster.
    """
    shortest, longest = WORD_LENGTHS
    words = F.explode(F.array_distinct(F.split(F.lower(F.col(text_column).cast("string")), r"[^\p{L}]+"))).alias("word")
    counts = documents.select(words).where(F.char_length("word").between(shortest, longest)).groupBy("word").count()
    counts = checkpoint(counts.withColumn("band", F.floor(16 * F.log2("count")).cast("int")))
    lowest, found = 0, 0
    for band, size in sorted(counts.groupBy("band").count().collect(), reverse=True):
        lowest, found = band, found + size
        if found >= DICTIONARY_WORDS:
            break
    rows = counts.where(F.col("band") >= lowest).orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()
    return {row.word: rank for rank, row in enumerate(rows, 1)}


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _find_batches(batches, ranks: dict[str, int]):
    def listed(spans):
        return [{"kind": KINDS[span.kind], "start": span.start, "end": span.end} for span in spans]

    for batch in batches:
        base, every = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            lowered = text.lower()
            found = pattern_spans(text, lowered)
            base.append(listed(found))
            every.append(listed(sorted([*found, *value_spans(text, lowered, found, ranks)])))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, _SPAN_TYPE), pa.array(every, _SPAN_TYPE)], names=["id", "base", "spans"])


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of secrets in every whole text.

    Returns one row per input row: the id column, ``base`` (what the patterns find)
    and ``spans`` (with the hard values after credential words), both arrays of
    kind, start and exclusive end in characters, by start.  NULL and empty texts have
    none; other columns are ignored.
    """
    ranks = common_words(documents, text_column)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(lambda batches: _find_batches(batches, ranks), f"id {kind}, base {_SPANS}, spans {_SPANS}")
    return found.withColumnRenamed("id", id_column)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def joined(column: str):
        return F.array_join(F.transform(column, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
