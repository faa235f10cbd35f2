"""Differences between sets of rows that may repeat."""

import random
from collections import Counter

from citaflow.operators.bags import apply_difference, bag_difference


def test_random_bags(spark):
    rng = random.Random(11)
    schema = "id int, email string, active int"

    def some():
        return [(rng.randrange(12), rng.choice(["a", "A", None, ""]), rng.choice([0, None])) for _ in range(60)]

    old, new = some(), some()[:50] + [(99, None, None)] * 3
    before, after = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    difference = bag_difference(before, after, "id")
    counts = Counter(old), Counter(new)
    ids = {row[0] for row in old}, {row[0] for row in new}
    assert {tuple(row) for row in difference.collect()} == {
        (*row, counts[0][row], counts[1][row], "added" if row[0] not in ids[0] else "removed" if row[0] not in ids[1] else "changed")
        for row in set(old) | set(new) if counts[0][row] != counts[1][row]
    }
    assert Counter(map(tuple, apply_difference(before, difference).collect())) == counts[1]
    assert bag_difference(before, before, "id").count() == 0
