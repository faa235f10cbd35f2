"""Sampling and splitting.

Spark's ``sample`` and ``randomSplit`` draw per partition, so a seeded draw
changes when the input is partitioned differently.  The keyed variants hash
each row's own key columns instead (see
:func:`citaflow.functions.columns.keyed_fraction`): a row's fate depends on
nothing else, the work is a narrow filter, and repeated rows share their
outcome.  A larger fraction always keeps a superset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citaflow.functions.columns import keyed_fraction

_SCALE = 2**32


def keyed_sample_mask(fraction: float, seed, keys) -> Column:
    """True for rows whose hashed key falls below ``fraction``."""
    return keyed_fraction(seed, *keys) < F.lit(fraction * _SCALE)


def bernoulli_sample(
    df: DataFrame, fraction: float = 0.5, seed: int = 42, keys=None
) -> DataFrame:
    """Sample rows without replacement.

    Without ``keys`` this is Spark's native per-partition sampler; with
    ``keys`` the sample is reproducible under any partitioning.
    """
    if keys:
        return df.filter(keyed_sample_mask(fraction, seed, keys))
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def keyed_split_label(
    weights=(0.7, 0.3), seed=42, keys=(), labels=("train", "test")
) -> Column:
    """Label each row by the hash range its key falls in."""
    total = float(sum(weights))
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc * _SCALE)
    if not bounds:
        return F.lit(labels[0])
    h = keyed_fraction(seed, *keys)
    expr = None
    for bound, label in zip(bounds, labels):
        cond = h < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def train_test_split(df: DataFrame, weights=(0.7, 0.3), seed=None, keys=None):
    """Split into disjoint sets that together hold every row.

    With ``keys`` the split hashes the keys (reproducible); without them it is
    Spark's ``randomSplit``, unseeded unless ``seed`` is given.
    """
    if keys:
        label = keyed_split_label(weights, 42 if seed is None else seed, keys,
                                  labels=tuple(str(i) for i in range(len(weights))))
        tagged = df.withColumn("__split", label)
        return [
            tagged.filter(F.col("__split") == str(i)).drop("__split")
            for i in range(len(weights))
        ]
    return df.randomSplit(list(weights), seed)
