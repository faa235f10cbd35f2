import math
import random

import pytest
from pyspark.sql import functions as F

from citaflow.llm import inner_products
from citaflow.llm.inner_products import top_inner_products


def _expected(rows, k):
    scaled = {
        key: [math.floor(256 * x) for x in vector] for key, vector in rows
        if vector is not None and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for query in (key for key in scaled if key % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[query], other, strict=False)), key) for key, other in scaled.items() if key != query)
        found |= {(query, rank, key, -score) for rank, (score, key) in enumerate(scores[:k], 1)}
    return found


@pytest.mark.parametrize("count", [4, 700])
def test_best_partners_equal_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr(inner_products, "BLOCK", 64)
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", 16)
    rng = random.Random(8)
    rows = [(key, [rng.gauss(0, 1) * rng.choice([0.1, 1, 3]) / (place + 1) for place in range(24)]) for key in range(count)]
    rows += [(1000 + key, list(rows[3][1])) for key in range(90)]
    rows += [(2000, None), (2010, [1.0, None]), (2020, [math.nan] * 24), (2030, [math.inf]), (2040, []), (2050, [2.0, 1.0])]
    # Finite vectors of any size take part; large components may cancel out.
    rows += [(3000, [70_000.0, -3e6, 0.5]), (3001, [3e6, 70_000.0]), (3010, [1e7, 1e7, 1.0]), (3011, [-1e7, 1e7, 2.0]), (3020, [-4e6] * 24)]
    table = spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, score string").repartition(3)
    found = top_inner_products(table, F.col("vec_id") % 10 == 0)
    assert {tuple(row) for row in found.collect()} == _expected(rows, 5)
    assert top_inner_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
