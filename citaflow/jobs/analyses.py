"""Analysis jobs over the warehouse.

The four stored analyses replace their result tables in the default layer:
``annual_profit``, ``cost_scenario``, ``completion_by_budget`` and
``profit_forecast``; the forecast reads the stored results of the first two.
``analyses_run`` builds the warehouse objects first and runs all four over the
stored dimension and fact.  A single analysis reads the dimension view and a
fact planned straight from the raw tables (:func:`lazy_inputs`), so nothing it
does not need is written.  The other jobs are read-only reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.jobs.warehouse import (
    APPOINTMENT_FACT_CHECK_SQL,
    BUDGET_ALLOCATION_CHECK_SQL,
    CLEAN,
    DEFAULT,
    RAW,
    SERVICE_DIMENSION_CHECK_SQL,
    build_allocation,
    build_dimension,
    build_fact,
    open_catalog,
)
from citaflow.plans import analyses as an
from citaflow.plans import warehouse as wh
from citaflow.sources.catalog import Catalog

# Stored analysis results, in the order they run.
ANALYSIS_TABLES = ("annual_profit", "cost_scenario", "completion_by_budget", "profit_forecast")


class Inputs:
    """The dimension, fact and raw inputs one analysis reads."""

    def __init__(self, cat: Catalog, fact: DataFrame, completed: DataFrame | None = None):
        self.cat = cat
        self.fact = fact
        self._completed = completed

    @property
    def completed(self) -> DataFrame:
        """Completed requests per year."""
        return self._completed if self._completed is not None else an.completed_per_year(self.fact)

    @property
    def dimension(self) -> DataFrame:
        return self.cat.read("service_dimension", CLEAN)

    @property
    def packages(self) -> DataFrame:
        return self.cat.raw("service_packages")

    @property
    def services(self) -> DataFrame:
        return self.cat.raw("service_catalog")


def built_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Build the warehouse objects, then read the stored dimension and fact."""
    cat = open_catalog(spark, data_dir)
    build_dimension(cat)
    build_fact(cat)
    return Inputs(cat, cat.read("appointment_fact", DEFAULT))


def lazy_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """The dimension view and a fact planned straight from the raw tables.

    A single analysis does not need the request table stored first: with the
    fact as one lazy plan, Catalyst prunes every column the analysis does not
    use (an annual profit reads only request time and status) and nothing
    intermediate is written.
    """
    cat = open_catalog(spark, data_dir)
    build_dimension(cat)
    users, identities, services = map(cat.raw, ("portal_users", "identity_docs", "service_catalog"))
    fact = wh.appointment_fact(wh.user_requests(users, identities, services), services)
    return Inputs(cat, fact, an.completed_per_year_from_accounts(users, identities, services))


def store_annual_profit(inp: Inputs) -> DataFrame:
    cat = inp.cat
    cat.store_table(an.profit_of_completions(inp.dimension, inp.completed), "annual_profit", DEFAULT)
    return cat.read("annual_profit", DEFAULT).orderBy("year")


def store_cost_scenario(inp: Inputs, **settings) -> DataFrame:
    cat = inp.cat
    cat.store_table(an.cost_scenario(inp.dimension, inp.packages, **settings), "cost_scenario", DEFAULT)
    return cat.read("cost_scenario", DEFAULT).orderBy("year")


def store_completion_by_budget(inp: Inputs, **settings) -> DataFrame:
    cat = inp.cat
    cat.store_table(an.completion_by_budget(inp.fact, inp.dimension, **settings), "completion_by_budget", DEFAULT)
    return cat.read("completion_by_budget", DEFAULT).orderBy("budget")


def store_profit_forecast(inp: Inputs, seed: int | None = None) -> DataFrame:
    cat = inp.cat
    profit = cat.read("annual_profit", DEFAULT)
    scenario = cat.read("cost_scenario", DEFAULT)
    cat.store_table(an.profit_forecast(profit, scenario, seed), "profit_forecast", DEFAULT)
    return cat.read("profit_forecast", DEFAULT)


def _profit_and_cost(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Annual profit and cost scenario, computed without storing them."""
    inp = lazy_inputs(spark, data_dir)
    return an.profit_of_completions(inp.dimension, inp.completed), an.cost_scenario(inp.dimension, inp.packages)


# --------------------------------------------------------------------------
# jobs
# --------------------------------------------------------------------------

def annual_profit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profit per service; replaces table default.annual_profit."""
    return store_annual_profit(lazy_inputs(spark, data_dir))


def cost_scenario_job(
    spark: SparkSession,
    data_dir: str,
    package: str = an.DEFAULT_PACKAGE,
    divisor: int = an.DEFAULT_DIVISOR,
    periods: int = an.DEFAULT_PERIODS,
    rate: int = an.DEFAULT_RATE,
) -> DataFrame:
    """What-if operating cost; replaces table default.cost_scenario."""
    cat = open_catalog(spark, data_dir)
    build_dimension(cat)
    return store_cost_scenario(Inputs(cat, None), package=package, divisor=divisor, periods=periods, rate=rate)


def completion_by_budget_job(
    spark: SparkSession,
    data_dir: str,
    lo: str = an.DEFAULT_LO,
    hi: str = an.DEFAULT_HI,
    fraction: float = an.DEFAULT_FRACTION,
    seed: int = an.DEFAULT_SEED,
) -> DataFrame:
    """Sampled completion counts; replaces table default.completion_by_budget."""
    return store_completion_by_budget(lazy_inputs(spark, data_dir), lo=lo, hi=hi, fraction=fraction, seed=seed)


def profit_forecast_job(
    spark: SparkSession,
    data_dir: str,
    package: str = an.DEFAULT_PACKAGE,
    divisor: int = an.DEFAULT_DIVISOR,
    periods: int = an.DEFAULT_PERIODS,
    rate: int = an.DEFAULT_RATE,
    split_seed: int | None = None,
) -> DataFrame:
    """Regression over the stored profit and cost results; replaces default.profit_forecast."""
    inp = lazy_inputs(spark, data_dir)
    store_annual_profit(inp)
    store_cost_scenario(inp, package=package, divisor=divisor, periods=periods, rate=rate)
    return store_profit_forecast(inp, split_seed)


def analyses_run_job(
    spark: SparkSession,
    data_dir: str,
    package: str = an.DEFAULT_PACKAGE,
    divisor: int = an.DEFAULT_DIVISOR,
    periods: int = an.DEFAULT_PERIODS,
    rate: int = an.DEFAULT_RATE,
    lo: str = an.DEFAULT_LO,
    hi: str = an.DEFAULT_HI,
    fraction: float = an.DEFAULT_FRACTION,
    seed: int = an.DEFAULT_SEED,
    split_seed: int | None = None,
) -> DataFrame:
    """Build the warehouse, run the four analyses in order, report stored row counts."""
    inp = built_inputs(spark, data_dir)
    cat = inp.cat
    store_annual_profit(inp)
    store_cost_scenario(inp, package=package, divisor=divisor, periods=periods, rate=rate)
    store_completion_by_budget(inp, lo=lo, hi=hi, fraction=fraction, seed=seed)
    store_profit_forecast(inp, split_seed)
    parts = [
        cat.read(name, DEFAULT).select(
            F.lit(name).alias("name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in ANALYSIS_TABLES
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def annual_profit_per_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly profit per service from that service's own completed appointments."""
    inp = lazy_inputs(spark, data_dir)
    return an.annual_profit_per_service(inp.dimension, inp.fact, inp.services)


def completion_by_service_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2020-2021 appointments by service, year, budget share and status."""
    inp = lazy_inputs(spark, data_dir)
    return an.completion_by_service_year(inp.fact, inp.dimension, inp.services)


def cost_scenario_by_package_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cost scenario for every package name, as 64-bit integers."""
    cat = open_catalog(spark, data_dir)
    build_dimension(cat)
    inp = Inputs(cat, None)
    return an.cost_scenario_by_package(inp.dimension, inp.packages)


def annual_profit_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit totals per year and overall."""
    inp = lazy_inputs(spark, data_dir)
    return an.annual_profit_rollup(an.profit_of_completions(inp.dimension, inp.completed))


def profit_forecast_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit predicted from operating cost of the same service and year, keyed hold-out."""
    profit, scenario = _profit_and_cost(spark, data_dir)
    return an.profit_forecast_by_year(profit, scenario)


def forecast_train_test_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's joined rows with a reproducible train/test label."""
    profit, scenario = _profit_and_cost(spark, data_dir)
    return an.forecast_train_test_split(profit, scenario)


def profit_regression_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of profit on operating cost: rows, intercept, slope, r2."""
    profit, scenario = _profit_and_cost(spark, data_dir)
    return an.profit_regression_fit(profit, scenario)


def profit_regression_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profit row scored by the fitted cost-to-profit line, with residuals."""
    profit, scenario = _profit_and_cost(spark, data_dir)
    return an.profit_regression_score(profit, scenario)


def forecast_feature_arrays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's feature vectors as arrays of doubles."""
    profit, scenario = _profit_and_cost(spark, data_dir)
    return an.forecast_feature_arrays(profit, scenario)


def profit_trend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's profit per service from a straight-line trend."""
    inp = lazy_inputs(spark, data_dir)
    return an.profit_trend_forecast(an.profit_of_completions(inp.dimension, inp.completed))


def completed_requests_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's completed requests from a straight-line trend over yearly counts."""
    cat = open_catalog(spark, data_dir)
    return an.completed_requests_trend(cat.raw("portal_users"))


def budget_allocation_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: budget handed out by the equal integer split and what it loses."""
    cat = open_catalog(spark, data_dir)
    build_allocation(cat)
    return an.budget_allocation_audit(
        cat.read("budget_allocation", RAW), cat.raw("annual_budget")
    )


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

_DIM = "(" + SERVICE_DIMENSION_CHECK_SQL + ")"
_FACT = "(" + APPOINTMENT_FACT_CHECK_SQL + ")"

ANNUAL_PROFIT_CHECK_SQL = f"""
WITH n AS (
  SELECT year(requested_at) AS year, count(*) AS completed
  FROM {_FACT} f WHERE status = 'Completo' GROUP BY 1
)
SELECT service, CAST(d.year AS INTEGER) AS year, CAST(n.completed AS BIGINT) AS completed,
       CAST(budget + price * n.completed - annual_cost AS BIGINT) AS profit,
       count(*) AS count
FROM {_DIM} d JOIN n ON n.year = d.year
GROUP BY ALL
"""

COST_SCENARIO_CHECK_SQL = f"""
WITH p AS (SELECT min(package_price) AS p FROM service_packages WHERE name = ' vip')
SELECT service, CAST(year AS INTEGER) AS year, annual_cost,
       CAST(trunc(annual_cost / 3 + p.p * 12 * 564) AS INTEGER) AS new_cost,
       count(*) AS count
FROM {_DIM} d, p
GROUP BY ALL
"""

COMPLETION_BY_BUDGET_CHECK_SQL = f"""
WITH kept AS (
  SELECT * FROM {_FACT} f
  WHERE requested_at >= TIMESTAMP '2020-01-01' AND requested_at <= TIMESTAMP '2021-12-31'
    AND ('0x' || substr(md5('42:' || user_id || ':' || service_ordinal), 1, 8))::BIGINT
        < 0.5 * 4294967296
)
SELECT d.budget, k.status, count(*) AS count
FROM kept k JOIN {_DIM} d ON d.id = k.service_ordinal
GROUP BY ALL
"""

_NUMBERED = "(SELECT row_number() OVER (ORDER BY service_id) AS ordinal, service FROM service_catalog)"

ANNUAL_PROFIT_PER_SERVICE_CHECK_SQL = f"""
WITH n AS (
  SELECT s.service, year(f.requested_at) AS year, count(*) AS completed
  FROM {_FACT} f JOIN {_NUMBERED} s ON s.ordinal = f.service_ordinal
  WHERE f.status = 'Completo' GROUP BY ALL
), d AS (SELECT DISTINCT service, price, year, budget, annual_cost FROM {_DIM} x)
SELECT d.service, CAST(d.year AS INTEGER) AS year, d.budget, CAST(n.completed AS BIGINT) AS completed,
       CAST(d.budget + d.price * n.completed - d.annual_cost AS BIGINT) AS profit
FROM d JOIN n ON n.service = d.service AND n.year = d.year
"""

COMPLETION_BY_SERVICE_YEAR_CHECK_SQL = f"""
WITH f AS (
  SELECT s.service, year(f.requested_at) AS year, f.status
  FROM {_FACT} f JOIN {_NUMBERED} s ON s.ordinal = f.service_ordinal
  WHERE f.requested_at >= TIMESTAMP '2020-01-01' AND f.requested_at < TIMESTAMP '2022-01-01'
), d AS (SELECT DISTINCT service, year, budget FROM {_DIM} x)
SELECT f.service, CAST(f.year AS INTEGER) AS year, d.budget, f.status, count(*) AS count
FROM f JOIN d ON d.service = f.service AND d.year = f.year
GROUP BY ALL
"""

COST_SCENARIO_BY_PACKAGE_CHECK_SQL = f"""
WITH p AS (SELECT name AS package, min(package_price) AS p FROM service_packages GROUP BY 1),
     d AS (SELECT DISTINCT service, year, annual_cost FROM {_DIM} x)
SELECT package, service, CAST(year AS INTEGER) AS year, annual_cost,
       CAST(trunc(annual_cost / 3 + p * 12 * 564) AS BIGINT) AS new_cost
FROM p CROSS JOIN d
"""

_PROFIT = "(" + ANNUAL_PROFIT_CHECK_SQL + ")"
_COST = "(" + COST_SCENARIO_CHECK_SQL + ")"

ANNUAL_PROFIT_ROLLUP_CHECK_SQL = f"""
SELECT CAST(year AS INTEGER) AS year, count(DISTINCT service) AS services,
       CAST(sum(profit) AS BIGINT) AS total_profit
FROM {_PROFIT} p GROUP BY ROLLUP (year)
"""

_PAIRS_BY_SERVICE = f"""
(SELECT p.service, CAST(p.year AS INTEGER) AS year, CAST(c.year AS INTEGER) AS cost_year,
        c.annual_cost, p.profit
 FROM {_PROFIT} p JOIN {_COST} c ON c.service = p.service
 WHERE c.annual_cost IS NOT NULL AND p.profit IS NOT NULL)
"""

_PAIRS_BY_YEAR = f"""
(SELECT p.service, CAST(p.year AS INTEGER) AS year, c.annual_cost, p.profit
 FROM {_PROFIT} p JOIN {_COST} c ON c.service = p.service AND c.year = p.year
 WHERE c.annual_cost IS NOT NULL AND p.profit IS NOT NULL)
"""

FORECAST_TRAIN_TEST_SPLIT_CHECK_SQL = f"""
SELECT *, CASE WHEN ('0x' || substr(md5('42:' || service || ':' || year || ':' || cost_year), 1, 8))::BIGINT
                    >= 0.7 * 4294967296 THEN 'test' ELSE 'train' END AS split
FROM {_PAIRS_BY_SERVICE} r
"""

PROFIT_REGRESSION_FIT_CHECK_SQL = f"""
SELECT count(*) AS rows,
       CASE WHEN min(annual_cost) < max(annual_cost) THEN regr_intercept(profit, annual_cost) END AS intercept,
       CASE WHEN min(annual_cost) < max(annual_cost) THEN regr_slope(profit, annual_cost) END AS slope,
       CASE WHEN min(annual_cost) < max(annual_cost) THEN regr_r2(profit, annual_cost) END AS r2
FROM {_PAIRS_BY_YEAR} r
"""

PROFIT_REGRESSION_SCORE_CHECK_SQL = f"""
WITH fit AS ({PROFIT_REGRESSION_FIT_CHECK_SQL})
SELECT r.service, r.year, r.annual_cost, r.profit,
       fit.intercept + fit.slope * r.annual_cost AS prediction,
       r.profit - (fit.intercept + fit.slope * r.annual_cost) AS residual
FROM {_PAIRS_BY_YEAR} r CROSS JOIN fit
"""

PROFIT_FORECAST_BY_YEAR_CHECK_SQL = f"""
WITH r AS (
  SELECT *, ('0x' || substr(md5('42:' || service || ':' || year), 1, 8))::BIGINT
            >= 0.7 * 4294967296 AS held_out
  FROM {_PAIRS_BY_YEAR} x
), fit AS (
  SELECT regr_intercept(profit, annual_cost) AS b, regr_slope(profit, annual_cost) AS m
  FROM r WHERE NOT held_out
)
SELECT service, year, annual_cost, profit, b + m * annual_cost AS prediction
FROM r CROSS JOIN fit WHERE held_out
"""

FORECAST_FEATURE_ARRAYS_CHECK_SQL = f"""
SELECT service, year, profit, [CAST(annual_cost AS DOUBLE), CAST(profit AS DOUBLE)] AS features
FROM {_PAIRS_BY_SERVICE} r
"""

PROFIT_TREND_FORECAST_CHECK_SQL = f"""
WITH pts AS (SELECT DISTINCT service, year, profit FROM {_PROFIT} p WHERE profit IS NOT NULL)
SELECT service, CAST(max(year) + 1 AS INTEGER) AS next_year,
       CASE WHEN min(year) < max(year) THEN regr_slope(profit, year) END AS slope,
       CASE WHEN min(year) < max(year)
            THEN regr_intercept(profit, year) + regr_slope(profit, year) * (max(year) + 1) END AS forecast
FROM pts GROUP BY service
"""

COMPLETED_REQUESTS_TREND_CHECK_SQL = """
WITH y AS (
  SELECT year(created_at) AS year, sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS completed
  FROM portal_users WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT CAST(max(year) + 1 AS INTEGER) AS next_year,
       CASE WHEN min(year) < max(year) THEN regr_slope(completed, year) END AS slope,
       CASE WHEN min(year) < max(year)
            THEN regr_intercept(completed, year) + regr_slope(completed, year) * (max(year) + 1) END
         AS forecast
FROM y
"""

BUDGET_ALLOCATION_AUDIT_CHECK_SQL = f"""
WITH b AS (SELECT year, count(*) AS budget_rows, sum(budget) AS total_budget
           FROM (SELECT DISTINCT year, budget, cost FROM annual_budget) t GROUP BY year),
     a AS (SELECT year, count(*) AS divisor, sum(service_budget) AS allocated
           FROM ({BUDGET_ALLOCATION_CHECK_SQL}) t GROUP BY year)
SELECT CAST(b.year AS INTEGER) AS year, b.budget_rows, coalesce(a.divisor, 0) AS divisor,
       CAST(b.total_budget AS BIGINT) AS total_budget,
       CAST(coalesce(a.allocated, 0) AS BIGINT) AS allocated,
       CAST(b.total_budget - coalesce(a.allocated, 0) AS BIGINT) AS remainder
FROM b LEFT JOIN a ON a.year = b.year
"""
