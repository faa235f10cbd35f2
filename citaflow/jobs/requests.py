"""Jobs over the request log: its fact table, overlaps, episodes, totals and applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citaflow.jobs.warehouse import DEFAULT, open_catalog
from citaflow.plans import requests as rq


def request_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with price and account state at that moment, as table default.request_fact."""
    cat = open_catalog(spark, data_dir)
    fact = rq.request_fact(*map(cat.raw, ("service_requests", "service_catalog", "account_changes")))
    return cat.store_table(fact, "request_fact", DEFAULT)


def overlapping_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests made while the same account had others open."""
    return rq.overlapping_requests(open_catalog(spark, data_dir).raw("service_requests"))


def request_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's requests in episodes separated by 30 quiet days."""
    return rq.request_episodes(open_catalog(spark, data_dir).raw("service_requests"))


def request_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by service, year and status with all totals."""
    return rq.request_cube(open_catalog(spark, data_dir).raw("service_requests"))


def applicants_by_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's applicants, then answer for all periods from the summaries.

    To take in new days, append their ``daily_applicants`` to default.applicants_by_day.
    """
    cat = open_catalog(spark, data_dir)
    summaries = cat.store_table(rq.daily_applicants(cat.raw("service_requests")), "applicants_by_day", DEFAULT)
    return rq.applicants_by_period(summaries)


def frequent_email_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent email domains of each request year."""
    return rq.frequent_email_domains(open_catalog(spark, data_dir).raw("portal_users"))


def licence_path_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learners of each year from theory test to licence."""
    return rq.licence_path_by_year(open_catalog(spark, data_dir).raw("service_requests"))


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

_ONCE = "(SELECT DISTINCT ON (request_id) * FROM service_requests)"

REQUEST_FACT_CHECK_SQL = f"""
WITH known AS (
  SELECT r.request_id, arg_max(c, (c.changed_at, c.change_no)) AS state
  FROM {_ONCE} r JOIN account_changes c ON c.id = r.account_id AND c.changed_at <= r.requested_at
  GROUP BY 1
)
SELECT r.request_id, r.account_id, r.service_id, r.requested_at,
       CASE WHEN r.is_completed = 1 THEN 'Completo' ELSE 'Incompleto' END AS status, s.price AS cost,
       CASE WHEN k.state IS NULL THEN 'unknown' WHEN k.state.op = 'D' THEN 'deleted' ELSE 'present' END AS account_state,
       CASE WHEN k.state.op <> 'D' THEN k.state.email END AS email,
       CASE WHEN k.state.op <> 'D' THEN k.state.is_active END AS is_active
FROM {_ONCE} r
LEFT JOIN known k ON k.request_id = r.request_id
LEFT JOIN (SELECT DISTINCT service_id, price FROM service_catalog) s ON s.service_id = r.service_id
WHERE r.requested_at IS NOT NULL
"""

OVERLAPPING_REQUESTS_CHECK_SQL = f"""
WITH r AS (
  SELECT * FROM {_ONCE} t
  WHERE account_id IS NOT NULL AND requested_at IS NOT NULL AND (closed_at IS NULL OR closed_at > requested_at)
)
SELECT a.request_id, a.account_id, a.requested_at, count(*) AS open_requests,
       count(*) FILTER (WHERE b.service_id = a.service_id) AS same_service,
       arg_min(b.request_id, (b.requested_at, b.request_id)) AS first_request_id
FROM r a JOIN r b ON b.account_id = a.account_id AND (b.requested_at, b.request_id) < (a.requested_at, a.request_id)
                 AND (b.closed_at IS NULL OR b.closed_at > a.requested_at)
GROUP BY ALL
"""

REQUEST_EPISODES_CHECK_SQL = f"""
WITH r AS (
  SELECT *, coalesce(requested_at - lag(requested_at) OVER w >= INTERVAL 720 HOURS, true) AS begins
  FROM {_ONCE} t WHERE account_id IS NOT NULL AND requested_at IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY requested_at, request_id)
), e AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY account_id ORDER BY requested_at, request_id) AS episode FROM r
)
SELECT account_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(DISTINCT service_id) AS services, count(*) FILTER (WHERE is_completed = 1) AS completed
FROM e GROUP BY account_id, episode
"""

REQUEST_CUBE_CHECK_SQL = f"""
WITH r AS (SELECT *, year(requested_at) AS year FROM {_ONCE} t WHERE requested_at IS NOT NULL)
SELECT CASE grouping(service_id, year) WHEN 0 THEN 'service_year' WHEN 1 THEN 'service' WHEN 2 THEN 'year' ELSE 'all' END AS level,
       service_id, CAST(year AS INTEGER) AS year, count(*) FILTER (WHERE is_completed = 1) AS completed,
       count(*) FILTER (WHERE is_completed <> 1) AS not_completed, count(*) FILTER (WHERE is_completed IS NULL) AS undecided,
       count(*) AS requests
FROM r GROUP BY CUBE (service_id, year) HAVING count(*) > 0
"""

LICENCE_PATH_BY_YEAR_CHECK_SQL = """
WITH r AS (SELECT * FROM service_requests WHERE is_completed = 1 AND account_id IS NOT NULL AND closed_at IS NOT NULL),
     theory AS (SELECT account_id, min(closed_at) AS theory FROM r WHERE service_id = 1 GROUP BY 1),
     practical AS (SELECT r.account_id, min(closed_at) AS practical FROM r JOIN theory USING (account_id)
                   WHERE service_id = 2 AND closed_at > theory GROUP BY 1),
     licence AS (SELECT r.account_id, min(closed_at) AS licence FROM r JOIN practical USING (account_id)
                 WHERE service_id = 4 AND closed_at > practical GROUP BY 1)
SELECT CAST(year(theory) AS INTEGER) AS year, count(*) AS learners, count(practical) AS practical, count(licence) AS licensed,
       quantile_disc(datediff('day', CAST(theory AS DATE), CAST(practical AS DATE)), 0.5) AS days_to_practical,
       quantile_disc(datediff('day', CAST(practical AS DATE), CAST(licence AS DATE)), 0.5) AS days_to_licence
FROM theory LEFT JOIN practical USING (account_id) LEFT JOIN licence USING (account_id)
GROUP BY 1
"""
