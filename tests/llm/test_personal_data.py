"""All addresses and numbers here are made up for the tests."""

import random
import re

import numpy as np
import pytest

from citaflow.llm import span_tagger
from citaflow.llm.personal_data import KINDS, find_personal_data, mask_personal_data, pattern_spans, train_on_patterns

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += digit if place % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _expected(text):
    def digits(found):
        return [int(letter) for letter in found if letter in "0123456789"]

    checks = [
        lambda found: True, lambda found: all(int(part) <= 255 for part in found.split(".")),
        lambda found: 12 <= len(digits(found)) <= 19 and _luhn(digits(found)), lambda found: 9 <= len(digits(found)) <= 15,
    ]
    return sorted(
        (match.start(), kind, match.end())
        for kind, pattern in enumerate((EMAIL, IP, CARD, PHONE)) for match in re.finditer(pattern, text) if checks[kind](match[0])
    )


def _card(rng):
    digits = [4] + [rng.randrange(10) for _ in range(14)]
    return "".join(map(str, digits + [next(last for last in range(10) if _luhn([*digits, last]))]))


def _find(rng):
    return rng.choice([
        lambda: f"user{rng.randrange(99)}@mail{rng.randrange(9)}.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: _card(rng), lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}",
    ])()


def _prose(rng, count):
    return " ".join(rng.choice(["the", "river", "Version 2.0", "token=a91f", "mill,", "élan"]) for _ in range(count))


def test_patterns_equal_plain_expressions():
    rng = random.Random(1)
    pieces = ["@", ".", "+", "-", " ", "a", "B9", "12", "255.1", "4111 1111 1111 1111", "x@y.z", "é", "(5) ", "1.2.3.4", "300.", "_"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 14)))
        assert [tuple(span) for span in pattern_spans(text)] == _expected(text), text


@pytest.mark.parametrize("text", ["7" * 200_000, "a" * 200_000, "a@" * 60_000, "1." * 60_000, "+1 " * 60_000])
def test_long_runs_take_linear_time(text):
    pattern_spans(text)


def test_tagger_adds_what_runs_together(spark):
    rng = random.Random(5)
    texts = [f"{_prose(rng, 9)} {_find(rng)} {_prose(rng, 9)}" for _ in range(700)]
    joined = [f"{_prose(rng, 9)} +1 (415) 555-{rng.randrange(1000, 9999)} {_card(rng)} {_prose(rng, 9)}" for _ in range(60)]
    odd = [None, "", "x" * 70_000 + " a@b.cd", "no data here"]
    rows = [(key, text, "x") for key, text in enumerate([*texts, *joined, *odd])]
    documents = spark.createDataFrame(rows, "doc_id long, text string, spans string").coalesce(1)
    found = {row.doc_id: row for row in find_personal_data(documents).collect()}
    assert len(found) == len(rows)
    for key, text, _ in rows:
        base = [(span.start, KINDS.index(span.kind), span.end) for span in found[key].base]
        assert base == _expected(text or "") and set(found[key].base) <= set(found[key].spans)
    assert sum(len(found[key].spans) > len(found[key].base) for key in range(len(texts))) <= 7
    added = [len(found[len(texts) + place].spans) for place in range(len(joined))]
    assert sum(added) > len(joined)

    masked = {row.doc_id: row.text for row in mask_personal_data(documents).collect()}
    assert masked[len(rows) - 4] is None and masked[len(rows) - 2].endswith("x <email>") and masked[len(rows) - 1] == "no data here"
    assert not any(re.search(EMAIL, text or "") for text in masked.values())
    assert find_personal_data(documents.limit(0)).count() == 0


def test_tagger_learns_from_finds_behind_many_other_numbers(spark):
    rng = random.Random(8)
    numbers = [" ".join(f"{rng.choice(['width', 'height', 'year'])} {rng.randrange(9999)} and so on for a while," for _ in range(40)) for _ in range(150)]
    finds = [f"{_prose(rng, 9)} {_find(rng)} {_prose(rng, 9)}" for _ in range(400)]
    joined = [f"{_prose(rng, 9)} +1 (415) 555-{rng.randrange(1000, 9999)} {_card(rng)} {_prose(rng, 9)}" for _ in range(40)]
    documents = spark.createDataFrame(list(enumerate([*numbers, *finds, *joined])), "doc_id long, text string").coalesce(1)
    rows = find_personal_data(documents).collect()
    assert sum(len(row.spans) for row in rows if row.doc_id >= len(numbers) + len(finds)) > len(joined)
    assert not any(row.spans for row in rows if row.doc_id < len(numbers))


def test_training_needs_one_find_only(spark):
    numbers = [(f"page {number} of 9000",) for number in range(3000)]
    long_address = "a" * 90 + "@mail.example.com"
    assert train_on_patterns(spark.createDataFrame(numbers, "text string")) is None
    assert train_on_patterns(spark.createDataFrame([*numbers, (long_address,)], "text string")) is not None


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    codes, tags = rng.integers(0, span_tagger.CLASSES, (3, 7)), rng.integers(0, 5, (3, 7))
    sizes = [(2, span_tagger.CLASSES, 4 * span_tagger.HIDDEN), (2, span_tagger.HIDDEN, 4 * span_tagger.HIDDEN), (2 * span_tagger.HIDDEN, 5), (5,), (5, 5)]
    weights = [rng.normal(0, 0.3, size) for size in sizes]

    def loss():
        scores = span_tagger._scores(span_tagger.Tagger(*weights), codes)[0]
        total = state = scores[:, 0]
        for step in range(1, 7):
            ways = state[:, :, None] + weights[4]
            state = np.log(np.exp(ways).sum(axis=1)) + scores[:, step]
        total = np.log(np.exp(state).sum(axis=1))
        own = np.take_along_axis(scores, tags[:, :, None], axis=2).sum(axis=(1, 2)) + weights[4][tags[:, :-1], tags[:, 1:]].sum(axis=1)
        return (total - own).mean()

    for weight, slope in zip(weights, span_tagger._gradients(span_tagger.Tagger(*weights), codes, tags), strict=True):
        place = tuple(rng.integers(0, size) for size in weight.shape)
        if weight.ndim == 3:
            place = (place[0], codes[0, 3] if weight.shape[1] == span_tagger.CLASSES else place[1], place[2])
        weight[place] += 1e-5
        high = loss()
        weight[place] -= 2e-5
        low = loss()
        weight[place] += 1e-5
        assert slope[place] == pytest.approx((high - low) / 2e-5, abs=1e-6)
