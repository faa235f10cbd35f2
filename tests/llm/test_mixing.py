import random

import pytest

from citaflow.llm import mixing
from tests.llm.brute_force import words


def _targets(sizes):
    """Reshare what exceeds three times a source until nothing does."""
    weights = dict(zip(sorted(sizes, key=lambda name: (name is None, name)), [5, 2, 1] * len(sizes), strict=False))
    full, targets = set(), {}
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[name] for name in full)
        open_weight = sum(weights[name] for name in sizes if name not in full)
        targets = {name: 3 * sizes[name] if name in full else rest * weights[name] / open_weight for name in sizes}
        above = {name for name in sizes if targets[name] > 3 * sizes[name] * (1 + 1e-12)}
        if not above:
            return targets
        full |= above


def _documents():
    rng = random.Random(4)
    shares = {"news": 40, "Web": 700, None: 30, "books": 12, "äther": 90, "": 25}
    rows = [(name, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(1, 60)))) for name, count in shares.items() for _ in range(count)]
    rows += [("news", None), ("news", ""), ("empty", " ")]
    return [(key, text, name, 1) for key, (name, text) in enumerate(rows)]


@pytest.mark.parametrize("group_rows", [2_000, 50])
def test_sources_come_near_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(mixing, "GROUP_ROWS", group_rows)
    rows = _documents()
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    sizes = {}
    for _, text, name, _ in rows:
        sizes[name] = sizes.get(name, 0) + len(words(text))
    targets = _targets(sizes)
    found = mixing.mix_sources(documents, ["doc_id", "source"]).collect()
    assert len(found) == len(rows)
    taken = dict.fromkeys(sizes, 0)
    for row in found:
        name = row.document.source
        assert row.source_size == sizes[name] and row["size"] == len(words(rows[row.document.doc_id][1]))
        assert row.target == pytest.approx(targets[name])
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        taken[name] += row.taken
    assert all(abs(taken[name] - targets[name]) <= 60 for name in sizes)
    again = mixing.mix_sources(documents.repartition(7), ["doc_id", "source"]).collect()
    assert {(row.document.doc_id, row.taken, row.position) for row in found} == {(row.document.doc_id, row.taken, row.position) for row in again}


def test_training_order_follows_the_schedule(spark):
    documents = spark.createDataFrame(_documents(), "doc_id long, text string, source string, size int")
    ordered = mixing.training_order(documents)
    assert ordered.columns == documents.columns
    sources = [row.source for row in ordered.collect()]
    # "" comes first by name: its share rises; "books" falls between, and "äther" and NULL repeat the cycle.
    half = len(sources) // 2
    assert sources[half:].count("") > sources[:half].count("")
    assert mixing.training_order(documents.limit(0)).count() == 0
