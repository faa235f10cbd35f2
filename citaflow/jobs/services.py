"""Jobs over the log of requests for single services, and data tests of the raw tables."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from citaflow.jobs.warehouse import DEFAULT, open_catalog
from citaflow.plans import services as sv
from citaflow.plans.completion import CompletionModel, choose_completion_model, load_completion_model
from citaflow.sources.catalog import Catalog
from citaflow.sources.tables import read_table

TESTED_TABLES = ("service_catalog", "annual_budget", "web_links", "portal_users", "identity_docs", "service_requests")


def service_demand_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per requested service and year."""
    return sv.service_demand_by_year(
        read_table(spark, data_dir, "service_requests"), read_table(spark, data_dir, "service_catalog")
    )


def service_waiting_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long people waited for each service, against the promised wait."""
    return sv.service_waiting_times(
        read_table(spark, data_dir, "service_requests"), read_table(spark, data_dir, "service_catalog")
    )


def service_backlog_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests each service has waiting at the end of each day."""
    return sv.service_backlog_by_day(read_table(spark, data_dir, "service_requests"))


def source_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failures of the unique, not-null and reference tests over the raw tables."""
    return sv.source_tests({name: read_table(spark, data_dir, name) for name in TESTED_TABLES})


def applicant_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicant behind each account, by shared document numbers and addresses."""
    return sv.applicant_dimension(*(read_table(spark, data_dir, name) for name in ("portal_users", "identity_docs", "account_changes")))


def completion_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of completion of each request since 2024, learned from earlier ones."""
    return sv.completion_prediction(read_table(spark, data_dir, "service_requests"))


def completion_model_choice_job(
    spark: SparkSession, data_dir: str, cutoff: str = "2023-07-01", until: str = "2024-01-01"
) -> DataFrame:
    """Compare model settings on later months and store the best model; its folder is in default.completion_model."""
    cat = open_catalog(spark, data_dir)
    model, trials = choose_completion_model(
        cat.raw("service_requests"), datetime.fromisoformat(cutoff), datetime.fromisoformat(until)
    )
    folder = f"{cat.layer_location(DEFAULT)}/models/completion-{uuid.uuid4().hex}"
    model.save(folder)
    cat.store_table(spark.createDataFrame([(str(model.setting), folder)], "setting string, folder string"), "completion_model", DEFAULT)
    return spark.createDataFrame(trials, "setting string, trained long, tried long, error double, chosen boolean")


def stored_completion_model(spark: SparkSession) -> CompletionModel:
    """The model that was chosen last."""
    return load_completion_model(spark, Catalog(spark).read("completion_model", DEFAULT).first()["folder"])


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

_ONCE = "(SELECT DISTINCT ON (request_id) * FROM service_requests)"
_LISTED = "(SELECT DISTINCT ON (service_id) service_id, service, est_days FROM service_catalog)"

SERVICE_DEMAND_BY_YEAR_CHECK_SQL = f"""
SELECT r.service_id, c.service, CAST(year(requested_at) AS INTEGER) AS year, count(*) AS requests,
       count(*) FILTER (WHERE is_completed = 1) AS completed
FROM {_ONCE} r LEFT JOIN {_LISTED} c ON c.service_id = r.service_id
WHERE requested_at IS NOT NULL GROUP BY ALL
"""

SERVICE_WAITING_TIMES_CHECK_SQL = f"""
SELECT c.service_id, c.service, c.est_days, count(*) AS requests,
       quantile_disc(wait, 0.5) AS median_days, quantile_disc(wait, 0.9) AS p90_days,
       avg(CASE WHEN c.est_days IS NOT NULL THEN CAST(wait > c.est_days AS INTEGER) END) AS late_share
FROM (SELECT service_id, datediff('day', CAST(requested_at AS DATE), CAST(closed_at AS DATE)) AS wait
      FROM {_ONCE} t WHERE is_completed = 1 AND closed_at >= requested_at) r
JOIN {_LISTED} c ON c.service_id = r.service_id
GROUP BY ALL
"""

SERVICE_BACKLOG_BY_DAY_CHECK_SQL = f"""
WITH r AS (SELECT * FROM {_ONCE} t WHERE requested_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= requested_at)),
     days AS (SELECT service_id, CAST(requested_at AS DATE) AS day, 1 AS opened, 0 AS closed FROM r
              UNION ALL SELECT service_id, CAST(closed_at AS DATE), 0, 1 FROM r WHERE closed_at IS NOT NULL),
     counts AS (SELECT service_id, day, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(closed) AS BIGINT) AS closed
                FROM days GROUP BY ALL)
SELECT *, CAST(sum(opened - closed) OVER (PARTITION BY service_id ORDER BY day) AS BIGINT) AS open_requests FROM counts
"""


def _repeated_sql(table: str, column: str) -> str:
    return f"""SELECT 'unique' AS test, '{table}' AS table_name, '{column}' AS column_name, count(*) AS failures
    FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1) t"""


def _missing_sql(table: str, column: str) -> str:
    return f"SELECT 'not_null', '{table}', '{column}', count(*) FROM {table} WHERE {column} IS NULL"


def _unknown_sql(table: str, column: str, parent: str, key: str) -> str:
    return f"""SELECT 'relationships', '{table}', '{column}', count(*) FROM {table} t
    WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = t.{column})"""


SOURCE_TESTS_CHECK_SQL = " UNION ALL ".join([
    _repeated_sql("service_catalog", "service_id"),
    _repeated_sql("annual_budget", "year"),
    _repeated_sql("identity_docs", "id"),
    _repeated_sql("service_requests", "request_id"),
    _missing_sql("portal_users", "created_at"),
    _missing_sql("web_links", "link"),
    _unknown_sql("identity_docs", "id", "portal_users", "id"),
    _unknown_sql("service_requests", "account_id", "portal_users", "id"),
    _unknown_sql("service_requests", "service_id", "service_catalog", "service_id"),
])
