import random

import pyarrow as pa
import pytest

from citaflow.llm import repeated_passages
from citaflow.llm.repeated_passages import remove_repeated_passages
from tests.llm.brute_force import words


def _expected(texts):
    first = {}
    found = {key: words(text) for key, text in texts.items()}
    for key in sorted(found):
        for place in range(len(found[key]) - 49):
            first.setdefault(tuple(found[key][place : place + 50]), key)
    result = {}
    for key, own in found.items():
        gone = {place + step for place in range(len(own) - 49) if first[tuple(own[place : place + 50])] < key for step in range(50)}
        result[key] = (len(own), len(gone), " ".join(word for place, word in enumerate(own) if place not in gone))
    return result


def _texts():
    rng = random.Random(7)

    def prose(count):
        return [f"w{rng.randrange(3000)}" for _ in range(count)]

    shared = [prose(rng.randrange(48, 140)) for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = [prose(rng.randrange(0, 90)) for _ in range(3)]
        passage = rng.choice(shared)
        cut = rng.randrange(0, 30)
        texts.append(rng.choice([" ", "\n", "  \t"]).join([*parts[0], *passage[cut:], *parts[1], *rng.choice(shared), *parts[2]]))
    texts += [texts[3]] * 4 + [None, "", "la " * 400, "la " * 300, "é " * 49, " ".join(["ÿ"] * 50), " ".join(["ÿ"] * 51)]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize(("shard_rows", "part_words"), [(4000, 250_000), (15, 250_000), (4000, 300)])
def test_removed_words_equal_brute_force(spark, monkeypatch, shard_rows, part_words):
    monkeypatch.setattr(repeated_passages, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(repeated_passages, "PART_WORDS", part_words)
    texts = _texts()
    rows = [(key, text, 1) for key, text in texts.items()] + [(None, texts[0], 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    found = {row.doc_id: tuple(row)[1:] for row in remove_repeated_passages(documents).collect()}
    assert found.pop(None)[1] == 0
    assert found == _expected(texts)
    assert remove_repeated_passages(documents.limit(0)).count() == 0


def test_phrases_of_many_texts_are_hashed_together(monkeypatch):
    calls = []
    hashed = repeated_passages.windows
    monkeypatch.setattr(repeated_passages, "windows", lambda *given: calls.append(given) or hashed(*given))
    texts = [text for text in _texts().values() if text] + ["one two", None]

    def phrases(batches):
        rows = [row for batch in repeated_passages._phrase_batches(batches) for row in batch.to_pylist()]
        return {(row["id"], row["code"], row["phrase"]) for row in rows}, len(rows)

    found = phrases([pa.record_batch({"id": list(range(len(texts))), "text": texts})])
    assert len(calls) == 1
    # Neighbours don't matter: each text names the same phrases on its own, and each of them once.
    alone = phrases([pa.record_batch({"id": [key], "text": pa.array([text], pa.string())}) for key, text in enumerate(texts)])
    assert found == alone and len(found[0]) == found[1]
