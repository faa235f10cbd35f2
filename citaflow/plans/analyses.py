"""Analyses over the warehouse: profit, cost scenarios, completion, forecasts.

The appointment fact is the only input that grows with the data.  Every
analysis reduces it first with a grouped count (partial aggregation on the
executors, so a year or status holding most rows costs one small buffer per
task), and only then joins the dimension, which has one row per service,
year and page.  Joins against the reduced fact are between tables of a few
hundred rows.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citaflow.functions.columns import COMPLETE, keyed_fraction, truncate_to_int
from citaflow.operators.regression import features_as_array, ols_fit, regression_pipeline
from citaflow.plans.warehouse import numbered_services

# Package whose fee the cost scenario adds (a leading space is part of the name).
DEFAULT_PACKAGE = " vip"
# Cost scenario: a third of the cost share plus the package fee for twelve
# periods at a fixed conversion rate.
DEFAULT_DIVISOR = 3
DEFAULT_PERIODS = 12
DEFAULT_RATE = 564
# Period of the completion analysis, and its keyed sample.
DEFAULT_LO = "2020-01-01"
DEFAULT_HI = "2021-12-31"
DEFAULT_FRACTION = 0.5
DEFAULT_SEED = 42
# Hold-out share and hashing seed of the forecasts.
TEST_SHARE = 0.3
SPLIT_SEED = 42


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def completed_per_year(fact: DataFrame) -> DataFrame:
    """Completed fact rows per calendar year of the request, over all services."""
    return (
        fact.filter(F.col("status") == COMPLETE)
        .groupBy(F.year("requested_at").alias("year"))
        .agg(F.count(F.lit(1)).alias("completed"))
    )


def completed_per_year_from_accounts(users: DataFrame, identities: DataFrame, services: DataFrame) -> DataFrame:
    """The same counts from the raw tables.

    Every account-identity pair asks for every service once, so the pairs are
    counted and multiplied by the number of services instead of being repeated.
    """
    pairs = (
        users.where("created_at IS NOT NULL AND is_active = 1").select("id", "created_at")
        .join(identities.select("id"), "id")
        .groupBy(F.year("created_at").alias("year")).agg(F.count(F.lit(1)).alias("pairs"))
    )
    offered = services.agg(F.count(F.lit(1))).scalar()
    return pairs.select("year", (F.col("pairs") * offered).alias("completed")).where("completed > 0")


def annual_profit(dimension: DataFrame, fact: DataFrame) -> DataFrame:
    """:func:`profit_of_completions` for the completed rows of the fact."""
    return profit_of_completions(dimension, completed_per_year(fact))


def profit_of_completions(dimension: DataFrame, completed: DataFrame) -> DataFrame:
    """Profit per dimension row: budget + price * n - annual cost, n = the year's completions.

    Rows equal in (service, year, completed, profit) collapse into one with
    their multiplicity as ``count``; sorted by year.
    """
    joined = dimension.join(completed, "year")
    profit = (F.col("budget") + F.col("price") * F.col("completed") - F.col("annual_cost"))
    return (
        joined.select(
            "service", F.col("year").cast("int").alias("year"),
            F.col("completed").cast("long").alias("completed"), profit.cast("long").alias("profit"),
        )
        .groupBy("service", "year", "completed", "profit")
        .count()
        .orderBy("year")
    )


def _completed_by_service(fact: DataFrame, services: DataFrame, lo=None, hi_exclusive=None):
    """Fact rows reduced to counts per (service, year, status), services by ordinal."""
    rows = fact
    if lo is not None:
        rows = rows.filter((F.col("requested_at") >= _ts(lo)) & (F.col("requested_at") < hi_exclusive))
    reduced = rows.groupBy(
        "service_ordinal", F.year("requested_at").alias("year"), "status"
    ).agg(F.count(F.lit(1)).alias("n"))
    named = numbered_services(services).select("service_ordinal", "service")
    return reduced.join(named, "service_ordinal").groupBy("service", "year", "status").agg(
        F.sum("n").alias("n")
    )


def _distinct_dimension(dimension: DataFrame, cols) -> DataFrame:
    return dimension.select(*cols).distinct()


def annual_profit_per_service(
    dimension: DataFrame, fact: DataFrame, services: DataFrame
) -> DataFrame:
    """Yearly profit per service from that service's own completed appointments."""
    n = (
        _completed_by_service(fact.filter(F.col("status") == COMPLETE), services)
        .groupBy("service", "year").agg(F.sum("n").alias("completed"))
    )
    dim = _distinct_dimension(dimension, ["service", "price", "year", "budget", "annual_cost"])
    joined = dim.join(n, ["service", "year"])
    return joined.select(
        "service", F.col("year").cast("int").alias("year"), "budget",
        F.col("completed").cast("long").alias("completed"),
        (F.col("budget") + F.col("price") * F.col("completed") - F.col("annual_cost"))
        .cast("long").alias("profit"),
    )


def package_price(
    packages: DataFrame, package: str = DEFAULT_PACKAGE, collation: str | None = None
) -> Column:
    """Lowest price of the package named ``package``; fails when there is none.

    Names compare byte for byte unless a ``collation`` is given (for example
    ``UTF8_LCASE_RTRIM``).  A scalar subquery: it stays in the plan and is
    evaluated once per query.
    """
    name = F.collate(F.col("name"), collation) if collation else F.col("name")
    lowest = packages.filter(name == F.lit(package)).agg(
        F.min("package_price")
    ).scalar()
    return F.coalesce(
        lowest, F.raise_error(F.lit(f"no package named {package!r}"))
    )


def cost_scenario(
    dimension: DataFrame,
    packages: DataFrame,
    package: str = DEFAULT_PACKAGE,
    divisor: int = DEFAULT_DIVISOR,
    periods: int = DEFAULT_PERIODS,
    rate: int = DEFAULT_RATE,
    result_type: str = "int",
    collation: str | None = None,
) -> DataFrame:
    """What-if cost: annual_cost / divisor + package fee * periods * rate, truncated.

    The result is a 32-bit integer that fails on overflow (``result_type``
    ``'long'`` widens it).  Rows equal in (service, year, annual_cost,
    new_cost) collapse with ``count``; sorted by year.
    """
    price = package_price(packages, package, collation)
    fee = price * F.lit(periods) * F.lit(rate)
    new_cost = truncate_to_int(F.col("annual_cost") / F.lit(divisor) + fee, result_type)
    return (
        # The price is asked for in every row, so a missing package fails without any cost too.
        dimension.where(price.isNotNull()).select(
            "service", F.col("year").cast("int").alias("year"), "annual_cost",
            F.when(F.col("annual_cost").isNotNull(), new_cost).alias("new_cost"),
        )
        .groupBy("service", "year", "annual_cost", "new_cost")
        .count()
        .orderBy("year")
    )


def cost_scenario_by_package(
    dimension: DataFrame,
    packages: DataFrame,
    divisor: int = DEFAULT_DIVISOR,
    periods: int = DEFAULT_PERIODS,
    rate: int = DEFAULT_RATE,
) -> DataFrame:
    """The cost scenario for every package name at once, as 64-bit integers."""
    prices = packages.groupBy(F.col("name").alias("package")).agg(
        F.min("package_price").alias("p")
    )
    dim = _distinct_dimension(dimension, ["service", "year", "annual_cost"])
    value = F.col("annual_cost") / F.lit(divisor) + F.col("p") * F.lit(periods) * F.lit(rate)
    # The result is defined as every package against every dimension row: a
    # product of two small, fixed-size tables (packages and service-years).
    return prices.crossJoin(dim).select(
        "package", "service", F.col("year").cast("int").alias("year"), "annual_cost",
        truncate_to_int(value, "long").alias("new_cost"),
    )


def completion_by_budget(
    fact: DataFrame,
    dimension: DataFrame,
    lo: str = DEFAULT_LO,
    hi: str = DEFAULT_HI,
    fraction: float = DEFAULT_FRACTION,
    seed: int = DEFAULT_SEED,
    whole_last_day: bool = False,
) -> DataFrame:
    """Sampled appointments in [lo, hi] counted by budget share and status.

    Bounds are midnight timestamps, so by default ``hi`` keeps only the first
    instant of its day; ``whole_last_day=True`` keeps the whole day.  The
    sample hashes (seed, user, service ordinal), so it does not depend on
    partitioning.  Kept rows join the dimension row whose id equals the
    service ordinal.
    """
    upper = F.col("requested_at") < F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp_ntz") \
        if whole_last_day else F.col("requested_at") <= _ts(hi)
    kept = fact.filter((F.col("requested_at") >= _ts(lo)) & upper).filter(
        keyed_fraction(seed, "user_id", "service_ordinal") < F.lit(fraction * 2**32)
    )
    # Reduce the fact to counts per ordinal and status before joining.
    reduced = kept.groupBy("service_ordinal", "status").agg(F.count(F.lit(1)).alias("n"))
    dim = dimension.select(F.col("id").alias("service_ordinal"), "budget")
    return (
        reduced.join(dim, "service_ordinal")
        .groupBy("budget", "status")
        .agg(F.sum("n").cast("long").alias("count"))
        .orderBy("budget")
    )


def completion_by_service_year(
    fact: DataFrame,
    dimension: DataFrame,
    services: DataFrame,
    lo: str = DEFAULT_LO,
    hi: str = DEFAULT_HI,
) -> DataFrame:
    """Appointments in [lo, hi] (whole days) by service, year, budget share and status."""
    hi_exclusive = F.date_add(F.lit(hi).cast("date"), 1).cast("timestamp_ntz")
    counts = _completed_by_service(fact, services, lo, hi_exclusive)
    dim = _distinct_dimension(dimension, ["service", "year", "budget"])
    return (
        counts.join(dim, ["service", "year"])
        .groupBy("service", F.col("year").cast("int").alias("year"), "budget", "status")
        .agg(F.sum("n").cast("long").alias("count"))
    )


def profit_cost_rows(profit: DataFrame, scenario: DataFrame, on=("service",)) -> DataFrame:
    """Profit rows joined with cost rows; NULL annual_cost or profit left out.

    Joined on service alone every profit year meets every cost year, and the
    cost side's year is kept as ``cost_year``.
    """
    p = profit.select("service", "year", "profit")
    c = scenario.select("service", F.col("year").alias("cost_year"), "annual_cost")
    if tuple(on) == ("service",):
        joined = p.join(c, "service")
    else:
        joined = p.join(c, (p["service"] == c["service"]) & (p["year"] == c["cost_year"])).drop(
            c["service"]
        )
    return joined.filter(F.col("annual_cost").isNotNull() & F.col("profit").isNotNull()).select(
        "service", F.col("year").cast("int").alias("year"),
        F.col("cost_year").cast("int").alias("cost_year"), "annual_cost", "profit",
    )


def profit_forecast(profit: DataFrame, scenario: DataFrame, seed: int | None = None) -> DataFrame:
    """Regress profit on (annual_cost, profit) and score a random 30% hold-out.

    The label is among the features, so the fit returns its input: the
    predictions equal the held-out profits.  The split is Spark's random
    split, unseeded unless ``seed`` is given.
    """
    rows = profit_cost_rows(profit, scenario)
    train, test = rows.randomSplit([1 - TEST_SHARE, TEST_SHARE], seed)
    # The fit makes several passes over the training rows: keep them for its
    # duration only.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = regression_pipeline(["annual_cost", "profit"], "profit").fit(train)
    finally:
        train.unpersist()
    return model.transform(test).select("service", "year", "profit", "prediction")


def forecast_train_test_split(profit: DataFrame, scenario: DataFrame) -> DataFrame:
    """Joined forecast rows labelled 'train' or 'test' by a keyed 70/30 hash split."""
    rows = profit_cost_rows(profit, scenario)
    h = keyed_fraction(SPLIT_SEED, "service", "year", "cost_year")
    return rows.withColumn(
        "split", F.when(h >= F.lit((1 - TEST_SHARE) * 2**32), "test").otherwise("train")
    )


def _score(rows: DataFrame, fit: DataFrame) -> DataFrame:
    # The fit is a global aggregate: one scalar subquery, evaluated once.
    line = fit.select(F.struct("intercept", "slope")).scalar()
    return rows.withColumn(
        "prediction", line.getField("intercept") + line.getField("slope") * F.col("annual_cost")
    )


def profit_forecast_by_year(profit: DataFrame, scenario: DataFrame) -> DataFrame:
    """Pair profit and cost rows of the same service and year, fit one line of
    profit on annual_cost over the training pairs, and score a keyed 30% hold-out.
    """
    rows = profit_cost_rows(profit, scenario, on=("service", "year"))
    held_out = keyed_fraction(SPLIT_SEED, "service", "year") >= F.lit((1 - TEST_SHARE) * 2**32)
    fit = ols_fit(rows.filter(~held_out), "profit", "annual_cost")
    return _score(rows.filter(held_out), fit).select(
        "service", "year", "annual_cost", "profit", "prediction"
    )


def profit_regression_fit(profit: DataFrame, scenario: DataFrame) -> DataFrame:
    """One row: rows used, intercept, slope and r2 of profit on annual_cost."""
    rows = profit_cost_rows(profit, scenario, on=("service", "year"))
    return ols_fit(rows, "profit", "annual_cost").select(
        F.col("rows").cast("long").alias("rows"), "intercept", "slope", "r2"
    )


def profit_regression_score(profit: DataFrame, scenario: DataFrame) -> DataFrame:
    """Every joined row scored by the fitted line, with its residual."""
    rows = profit_cost_rows(profit, scenario, on=("service", "year"))
    fit = ols_fit(rows, "profit", "annual_cost")
    return _score(rows, fit).select(
        "service", "year", "annual_cost", "profit", "prediction",
        (F.col("profit") - F.col("prediction")).alias("residual"),
    )


def forecast_feature_arrays(profit: DataFrame, scenario: DataFrame) -> DataFrame:
    """The forecast's assembled feature vectors as plain ``array<double>``."""
    rows = profit_cost_rows(profit, scenario)
    assembled = regression_pipeline(["annual_cost", "profit"], "profit").getStages()[0].transform(rows)
    return assembled.select("service", "year", "profit", features_as_array("features").alias("features"))


def profit_trend_forecast(profit: DataFrame) -> DataFrame:
    """Next year's profit per service from a straight line over its yearly profits."""
    points = profit.filter(F.col("profit").isNotNull()).select("service", "year", "profit").distinct()
    fit = points.groupBy("service").agg(
        (F.max("year") + 1).cast("int").alias("next_year"),
        F.when(F.min("year") < F.max("year"), F.regr_slope("profit", "year")).alias("slope"),
        F.when(F.min("year") < F.max("year"), F.regr_intercept("profit", "year")).alias("intercept"),
    )
    return fit.select(
        "service", "next_year", "slope",
        (F.col("intercept") + F.col("slope") * F.col("next_year")).alias("forecast"),
    )


def completed_requests_trend(users: DataFrame) -> DataFrame:
    """Next year's completed requests from a straight line over yearly counts."""
    yearly = (
        users.filter(F.col("created_at").isNotNull())
        .groupBy(F.year("created_at").alias("year"))
        .agg(F.sum(F.when(F.col("is_active") == 1, 1).otherwise(0)).alias("completed"))
    )
    return yearly.agg(
        (F.max("year") + 1).cast("int").alias("next_year"),
        F.when(F.min("year") < F.max("year"), F.regr_slope("completed", "year")).alias("slope"),
        F.when(F.min("year") < F.max("year"), F.regr_intercept("completed", "year")).alias("b"),
    ).select("next_year", "slope", (F.col("b") + F.col("slope") * F.col("next_year")).alias("forecast"))


def annual_profit_rollup(profit: DataFrame) -> DataFrame:
    """Distinct services and total profit per year, plus a grand-total row (year NULL).

    The grand total is a global aggregate, so it is present even when there
    is no profit row at all (0 services, NULL total).
    """
    measures = [
        F.count_distinct("service").alias("services"),
        F.sum("profit").cast("long").alias("total_profit"),
    ]
    per_year = profit.groupBy(F.col("year").cast("int").alias("year")).agg(*measures)
    overall = profit.agg(*measures).select(F.lit(None).cast("int").alias("year"), "services",
                                           "total_profit")
    return per_year.unionByName(overall)


def budget_allocation_audit(allocation: DataFrame, budget: DataFrame) -> DataFrame:
    """Per budget year: what the equal integer split hands out and what it loses."""
    rows = budget.select("year", "budget", "cost").distinct().groupBy("year").agg(
        F.count(F.lit(1)).alias("budget_rows"), F.sum("budget").alias("total_budget")
    )
    handed = allocation.groupBy("year").agg(
        F.count(F.lit(1)).alias("divisor"), F.sum("service_budget").alias("allocated")
    )
    return rows.join(handed, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.col("budget_rows").cast("long").alias("budget_rows"),
        F.coalesce("divisor", F.lit(0)).cast("long").alias("divisor"),
        F.col("total_budget").cast("long").alias("total_budget"),
        F.coalesce("allocated", F.lit(0)).cast("long").alias("allocated"),
        (F.col("total_budget") - F.coalesce("allocated", F.lit(0))).cast("long").alias("remainder"),
    )
