"""Properties of the reusable operators."""

from datetime import datetime

from hypothesis import HealthCheck, settings
from pyspark.sql import functions as F

from citaflow.functions.columns import keyed_fraction, string_to_int, truncate_to_int
from citaflow.operators.sampling import bernoulli_sample, keyed_split_label, train_test_split

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_keyed_sample_ignores_partitioning_and_nests(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "k")
    a = {r.k for r in bernoulli_sample(df.repartition(3), 0.3, 7, keys=["k"]).collect()}
    b = {r.k for r in bernoulli_sample(df.repartition(11), 0.3, 7, keys=["k"]).collect()}
    c = {r.k for r in bernoulli_sample(df, 0.5, 7, keys=["k"]).collect()}
    assert a == b and a <= c and 450 < len(a) < 750


def test_keyed_fraction_matches_md5_prefix(spark):
    import hashlib

    (row,) = spark.range(1).select(keyed_fraction(42, F.lit(17), F.lit(3)).alias("h")).collect()
    assert row.h == int(hashlib.md5(b"42:17:3").hexdigest()[:8], 16)


def test_split_is_disjoint_and_complete(spark):
    df = spark.range(0, 500).withColumnRenamed("id", "k")
    train, test = train_test_split(df, (0.7, 0.3), keys=["k"])
    tr = {r.k for r in train.collect()}
    te = {r.k for r in test.collect()}
    assert not tr & te and len(tr | te) == 500
    labels = df.select(keyed_split_label((0.7, 0.3), 42, ["k"]).alias("s")).distinct().collect()
    assert {r.s for r in labels} == {"train", "test"}


def test_string_to_int_edges(spark):
    df = spark.createDataFrame([("",), ("7",), ("-3",), ("2147483648",), ("x",), ("1:2",)], "s string")
    got = [r.v for r in df.select(string_to_int("s", "null").alias("v")).collect()]
    assert got == [0, 7, -3, None, None, None]


def test_truncate_to_int_goes_toward_zero(spark):
    df = spark.createDataFrame([(2.9,), (-2.9,), (None,)], "x double")
    got = [r.v for r in df.select(truncate_to_int("x").alias("v")).collect()]
    assert got == [2, -2, None]


def test_column_helpers(spark):
    from pyspark.sql.types import DoubleType, LongType

    from citaflow.functions.columns import (
        concat_null_safe,
        length_trimmed,
        load_timestamp,
        normalised_national_id,
        typed_divide,
    )

    df = spark.createDataFrame(
        [("Ana", None, "abc  ", " 1-2345-6789 ", 7, 2), (None, "Ruiz", "", "000000000", -7, 2),
         ("Eva", "Paz", None, "", 7, None)],
        "a string, b string, t string, n string, x long, y long",
    )
    rows = df.select(
        concat_null_safe("a", F.lit(" "), "b").alias("name"),
        length_trimmed("t").alias("len"),
        normalised_national_id("n").alias("num"),
        typed_divide("x", "y", LongType(), LongType()).alias("idiv"),
        typed_divide("x", "y", DoubleType(), LongType()).alias("fdiv"),
        load_timestamp("2030-01-02 03:04:05").alias("ts"),
    ).collect()
    assert [r.name for r in rows] == ["Ana ", " Ruiz", "Eva Paz"]
    assert [r.len for r in rows] == [3, 0, None]
    assert [r.num for r in rows] == ["123456789", None, None]
    assert [r.idiv for r in rows] == [3, -3, None]
    assert rows[0].fdiv == 3.5
    assert rows[0].ts == datetime(2030, 1, 2, 3, 4, 5)
