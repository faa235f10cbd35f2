import random

import numpy as np
import pytest

from citaflow.operators.components import connected_components
from citaflow.llm.near_duplicates import COORDINATES, _unconnected_pairs, keep_one_of_each, near_duplicates
from citaflow.llm.sketches import EMPTY, sketch_sets
from tests.llm.brute_force import shingles, similar_groups


def _edited(rng, words, changes):
    words = list(words)
    for place in rng.sample(range(len(words)), changes):
        words[place] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def _texts():
    """Random texts, graded copies of some, exact copies, and odd ones."""
    rng = random.Random(3)
    texts = []
    for _ in range(12):
        base = [f"v{rng.randrange(4000)}" for _ in range(rng.randrange(20, 300))]
        texts += [" ".join(base)] + [_edited(rng, base, changes) for changes in (0, 1, 2, 3, 5, 8)]
    texts += ["", None, " \t\n ", "One two", "one TWO", "one two three", "Ünï cödé tèxt hère now", "ünï cödé tèxt hère now"]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("width", [4, 5])
def test_groups_equal_those_of_all_pairs(spark, width):
    texts = _texts()
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = {row.doc_id: row for row in near_duplicates(documents, width=width).collect()}
    expected = similar_groups(texts, width)
    assert {key: row.component_id for key, row in rows.items()} == expected
    assert {key: row.n_shingles for key, row in rows.items()} == {key: len(shingles(text, width)) for key, text in texts.items()}
    assert all(row.kept == (row.component_id == key) for key, row in rows.items())


def test_large_group_of_loosely_similar_copies(spark):
    """Many copies around the limit: the smallest id alone does not connect them."""
    rng = random.Random(5)
    base = [f"v{place}" for place in range(120)]
    texts = {key: _edited(rng, base, rng.randrange(2, 7)) for key in range(700)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in near_duplicates(documents, width=4).collect()}
    assert found == similar_groups(texts, 4)


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{place}" for place in range(30_000))
    rows = [(1, "a b c d e f", "x"), (2, "a b c d e f", "y"), (2, "a b c d e f", "y"), (None, "a b c d e f", "z"),
            (3, None, "x"), (4, "", None), (5, long, "x"), (6, long + " end", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert sorted((row.doc_id or 0, row.digest or "") for row in kept.collect()) == [(0, "z"), (1, "x"), (3, "x"), (4, ""), (5, "x")]
    assert keep_one_of_each(documents.limit(0)).count() == 0


def test_sketches_fill_and_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(1, 2**63, 1200, dtype=np.uint64)
    sets = [pool[:1000], pool[200:], pool[:1], pool[:0]]
    rows = sketch_sets(np.concatenate(sets), np.array([len(one) for one in sets]), 240)
    assert (rows[:3] != EMPTY).all() and (rows[3] == EMPTY).all()
    assert abs((rows[0] == rows[1]).mean() - 800 / 1200) < 0.12


def test_components_of_chains_and_stars(spark):
    chain = [(place, place + 1) for place in range(100, 160)]
    star = [(7, place) for place in range(500, 700)] + [(7, 7), (None, 3)]
    roots = {row.node: row.root for row in connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert roots == {**{place: 100 for place in range(101, 161)}, **{place: 7 for place in range(500, 700)}}


def test_large_bucket_with_one_stranger_takes_linear_work(spark):
    """All members of one bucket are linked but one, which then meets each of them once."""
    count = 100_000
    variants = spark.range(count).selectExpr("id", f"cast(repeat('s', {COORDINATES}) AS binary) AS sketch")
    members = spark.range(count).selectExpr("id", "0 AS band", "7L AS bucket", "0L AS first")
    roots = spark.range(1, count - 1).selectExpr("id AS node", "0L AS root")
    pairs = _unconnected_pairs(members, variants, roots, 80)
    assert pairs.selectExpr("count(*)", "min(greatest(one, other))", "count(DISTINCT least(one, other))").first()[:] == (count - 1, count - 1, count - 1)


def test_of_equal_ids_the_first_by_columns_stays(spark):
    rows = [(1, "a b c d e f", "y"), (1, "a b c d e f", "x"), (1, "a b c d e f", "z")]
    for order in (rows, rows[::-1]):
        documents = spark.createDataFrame(order, "doc_id long, text string, source string").repartition(3)
        assert [row.source for row in keep_one_of_each(documents).collect()] == ["x"]
