"""Account and statistics jobs over the raw tables.

Read-only reports on the portal accounts and identity documents (request
volumes by year, month, weekday-hour, age band and creator; identity
de-duplication, conflicts and orphans; late requests; approximate distinct
applicants and age quantiles; keyed samples; gap-free request numbers;
data-quality counts) and on the two statistics feeds (driving tests, regional
visits, budget execution).  Two jobs also store what they split off:
``users_quarantine`` writes the request-ready and quarantined accounts, and
``users_by_year_export`` writes accounts partitioned by request year,
replacing only the years present in its input.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citaflow.jobs.warehouse import open_catalog
from citaflow.plans import accounts as ac
from citaflow.plans import statistics as st
from citaflow.sources.catalog import Catalog

DEFAULT = "default"


def _raw(spark: SparkSession, data_dir: str):
    cat = open_catalog(spark, data_dir)
    return cat, cat.raw


def requests_by_year_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per calendar year and status, one count per account."""
    _, t = _raw(spark, data_dir)
    return ac.requests_by_year_status(t("portal_users"))


def monthly_request_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly requests, completions and year-to-date total."""
    _, t = _raw(spark, data_dir)
    return ac.monthly_request_volume(t("portal_users"))


def completion_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completion rate of dated requests per applicant age band."""
    _, t = _raw(spark, data_dir)
    return ac.completion_by_age_band(t("portal_users"), t("identity_docs"))


def orphan_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity documents that belong to no account."""
    _, t = _raw(spark, data_dir)
    return ac.orphan_identities(t("portal_users"), t("identity_docs"))


def users_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account rows breaking each rule the request dataset depends on."""
    _, t = _raw(spark, data_dir)
    return ac.users_quality_report(t("portal_users"), t("identity_docs"), t("annual_budget"))


def users_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write request-ready and quarantined accounts; return the quarantined ones."""
    cat, t = _raw(spark, data_dir)
    clean, quarantined = ac.users_quarantine(t("portal_users"), t("identity_docs"))
    cat.store_table(clean, "portal_users_clean", DEFAULT)
    return cat.store_table(quarantined, "portal_users_quarantine", DEFAULT)


def identity_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One normalised identity per account id."""
    _, t = _raw(spark, data_dir)
    return ac.identity_dedup(t("identity_docs"))


def identity_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose identity rows disagree on the document number."""
    _, t = _raw(spark, data_dir)
    return ac.identity_conflicts(t("identity_docs"))


def late_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfilled requests far behind earlier-numbered accounts."""
    _, t = _raw(spark, data_dir)
    return ac.late_requests(t("portal_users"))


def approx_distinct_national_ids_per_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct applicants per request year."""
    _, t = _raw(spark, data_dir)
    return ac.approx_distinct_national_ids_per_year(t("portal_users"), t("identity_docs"))


def age_quantiles_by_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age per status."""
    _, t = _raw(spark, data_dir)
    return ac.age_quantiles_by_status(t("portal_users"), t("identity_docs"))


def request_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 1% sample of accounts."""
    _, t = _raw(spark, data_dir)
    return ac.request_sample(t("portal_users"))


def user_surrogate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free request numbers over all accounts in request-time order."""
    _, t = _raw(spark, data_dir)
    return ac.user_surrogate_keys(t("portal_users"))


def requests_by_creator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten creating accounts."""
    _, t = _raw(spark, data_dir)
    return ac.requests_by_creator(t("portal_users"))


def requests_by_weekday_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated requests per weekday and hour of day."""
    _, t = _raw(spark, data_dir)
    return ac.requests_by_weekday_hour(t("portal_users"))


def export_location(cat: Catalog, data_dir: str) -> str:
    """Export folder for one source folder, inside the default layer's location."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{cat.layer_location(DEFAULT)}/exports/users_by_year_{tag}"


def users_by_year_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accounts partitioned by request year; return the rows read back."""
    cat, t = _raw(spark, data_dir)
    users = t("portal_users")
    path = export_location(cat, data_dir)
    ac.export_users_by_year(users, path)
    back = spark.read.parquet(path)
    return back.select(*users.columns, F.col("request_year").cast("int").alias("request_year"))


def tests_per_request_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly driving-test volume against yearly requests."""
    _, t = _raw(spark, data_dir)
    return st.tests_per_request_by_year(t("driving_tests"), t("portal_users"))


def driving_test_pass_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly pass and no-show rates with the change from the year before."""
    _, t = _raw(spark, data_dir)
    return st.driving_test_pass_rate(t("driving_tests"))


def regional_visits_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share of the year's visits."""
    _, t = _raw(spark, data_dir)
    return st.regional_visits_share(t("regional_visits"))


def regional_visits_by_semester_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per region, year and derived semester."""
    _, t = _raw(spark, data_dir)
    return st.regional_visits_by_semester(t("regional_visits"))


def regional_visits_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked by yearly visits."""
    _, t = _raw(spark, data_dir)
    return st.regional_visits_rank(t("regional_visits"))


def regional_visits_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of each region's visits."""
    _, t = _raw(spark, data_dir)
    return st.regional_visits_growth(t("regional_visits"))


def budget_execution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating cost as a share of each year's budget."""
    _, t = _raw(spark, data_dir)
    return st.budget_execution(t("annual_budget"))


# --------------------------------------------------------------------------
# check SQL over the raw tables (DuckDB dialect)
# --------------------------------------------------------------------------

_STATUS = "CASE WHEN is_active = 1 THEN 'Completo' ELSE 'Incompleto' END"
_NORM = """CASE WHEN replace(replace(national_id, ' ', ''), '-', '') IN ('', '000000000') THEN NULL
               ELSE replace(replace(national_id, ' ', ''), '-', '') END"""

REQUESTS_BY_YEAR_STATUS_CHECK_SQL = f"""
SELECT CAST(year(created_at) AS INTEGER) AS year, {_STATUS} AS status, count(*) AS requests
FROM portal_users WHERE created_at IS NOT NULL GROUP BY ALL
"""

MONTHLY_REQUEST_VOLUME_CHECK_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS requests,
         CAST(sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS completed
  FROM portal_users WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT month, requests, completed,
       CAST(sum(requests) OVER (PARTITION BY year(month) ORDER BY month) AS BIGINT) AS year_to_date
FROM m
"""

COMPLETION_BY_AGE_BAND_CHECK_SQL = """
WITH a AS (SELECT id, max(age) AS age FROM identity_docs GROUP BY id),
     u AS (SELECT u.is_active, a.age FROM portal_users u LEFT JOIN a ON a.id = u.id
           WHERE u.created_at IS NOT NULL)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age < 16 OR age > 110 THEN 'invalid'
            WHEN age <= 17 THEN '16-17' WHEN age <= 24 THEN '18-24' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64'
            ELSE '65+' END AS band,
       count(*) AS requests,
       CAST(sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) / count(*) AS completion_rate
FROM u GROUP BY 1
"""

ORPHAN_IDENTITIES_CHECK_SQL = """
SELECT id, count(*) AS rows, min(national_id) AS national_id
FROM identity_docs WHERE id NOT IN (SELECT id FROM portal_users) GROUP BY id
"""

USERS_QUALITY_REPORT_CHECK_SQL = """
WITH n AS (SELECT id, count(*) AS k FROM identity_docs GROUP BY id),
     f AS (SELECT u.*, n.k, (SELECT count(*) FROM annual_budget b WHERE b.year = year(u.created_at)) AS nb
           FROM portal_users u LEFT JOIN n ON n.id = u.id)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'no_date' AS rule, count(*) FILTER (WHERE created_at IS NULL) AS rows FROM f
  UNION ALL SELECT 'no_status', count(*) FILTER (WHERE is_active IS NULL) FROM f
  UNION ALL SELECT 'no_identity', count(*) FILTER (WHERE k IS NULL) FROM f
  UNION ALL SELECT 'several_identities', count(*) FILTER (WHERE k >= 2) FROM f
  UNION ALL SELECT 'no_surname', count(*) FILTER (WHERE last_name IS NULL OR trim(last_name) = '') FROM f
  UNION ALL SELECT 'no_budget_year', count(*) FILTER (WHERE created_at IS NOT NULL AND nb = 0) FROM f
) t
"""

USERS_QUARANTINE_CHECK_SQL = """
SELECT id, CASE WHEN created_at IS NULL THEN 'no_date' ELSE 'no_identity' END AS reason
FROM portal_users u
WHERE created_at IS NULL OR NOT EXISTS (SELECT 1 FROM identity_docs i WHERE i.id = u.id)
"""

IDENTITY_DEDUP_CHECK_SQL = f"""
WITH n AS (SELECT id, {_NORM} AS num, age FROM identity_docs),
     c AS (SELECT id, min(num) AS national_id, count(DISTINCT num) AS numbers FROM n GROUP BY id)
SELECT c.id, c.national_id, c.numbers,
       (SELECT max(age) FROM n WHERE n.id = c.id
          AND (c.national_id IS NULL OR n.num = c.national_id)) AS age
FROM c
"""

LATE_REQUESTS_CHECK_SQL = """
WITH d AS (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM portal_users WHERE created_at IS NOT NULL
)
SELECT id, created_at,
       CAST(floor(date_diff('microsecond', created_at, prior) / 86400000000) AS INTEGER) AS lag_days
FROM d WHERE date_diff('microsecond', created_at, prior) > 30 * 86400000000
"""

REQUEST_SAMPLE_CHECK_SQL = """
SELECT id, created_at, is_active FROM portal_users
WHERE ('0x' || substr(md5('42:' || id), 1, 8))::BIGINT < 0.01 * 4294967296
"""

USER_SURROGATE_KEYS_CHECK_SQL = """
SELECT id, row_number() OVER (ORDER BY created_at ASC NULLS LAST, id) AS request_no
FROM portal_users
"""

REQUESTS_BY_CREATOR_CHECK_SQL = """
SELECT created_by, count(*) AS accounts,
       CAST(sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS completed,
       CAST(row_number() OVER (ORDER BY count(*) DESC, created_by) AS INTEGER) AS rank
FROM portal_users WHERE created_by IS NOT NULL
GROUP BY created_by ORDER BY count(*) DESC, created_by LIMIT 10
"""

USERS_BY_YEAR_EXPORT_CHECK_SQL = """
SELECT *, CAST(year(created_at) AS INTEGER) AS request_year FROM portal_users
"""

TESTS_PER_REQUEST_BY_YEAR_CHECK_SQL = """
WITH r AS (SELECT year(created_at) AS year, count(*) AS requests
           FROM portal_users WHERE created_at IS NOT NULL GROUP BY 1)
SELECT CAST(t.year AS INTEGER) AS year, CAST(approved + failed + no_show AS BIGINT) AS tests,
       r.requests, (approved + failed + no_show) / r.requests AS tests_per_request
FROM driving_tests t JOIN r ON r.year = t.year
"""

DRIVING_TEST_PASS_RATE_CHECK_SQL = """
WITH r AS (
  SELECT CAST(year AS INTEGER) AS year,
         CASE WHEN approved + failed <> 0 THEN approved / (approved + failed) END AS pass_rate,
         CASE WHEN approved + failed + no_show <> 0
              THEN no_show / (approved + failed + no_show) END AS no_show_rate
  FROM driving_tests
)
SELECT *, pass_rate - lag(pass_rate) OVER (ORDER BY year) AS pass_rate_change FROM r
"""

_DISTINCT_VISITS = "(SELECT DISTINCT * FROM regional_visits)"

REGIONAL_VISITS_SHARE_CHECK_SQL = f"""
WITH y AS (SELECT year, region_code, CAST(sum(visits) AS BIGINT) AS visits
           FROM {_DISTINCT_VISITS} v GROUP BY ALL)
SELECT year, region_code, visits, visits / sum(visits) OVER (PARTITION BY year) AS share FROM y
"""

REGIONAL_VISITS_BY_SEMESTER_CHECK_SQL = f"""
SELECT region_code, year, CAST(CASE WHEN quarter <= 2 THEN 1 ELSE 2 END AS INTEGER) AS semester,
       CAST(sum(visits) AS BIGINT) AS visits
FROM {_DISTINCT_VISITS} v GROUP BY ALL
"""

REGIONAL_VISITS_RANK_CHECK_SQL = f"""
WITH y AS (SELECT year, region_code, CAST(sum(visits) AS BIGINT) AS visits
           FROM {_DISTINCT_VISITS} v GROUP BY ALL)
SELECT year, region_code, visits,
       CAST(rank() OVER (PARTITION BY year ORDER BY visits DESC) AS INTEGER) AS rank
FROM y
"""

IDENTITY_CONFLICTS_CHECK_SQL = f"""
WITH n AS (SELECT id, {_NORM} AS num FROM identity_docs)
SELECT id, count(*) AS rows, count(DISTINCT num) AS numbers,
       min(num) AS first_number, max(num) AS last_number
FROM n GROUP BY id HAVING count(DISTINCT num) >= 2
"""

REGIONAL_VISITS_GROWTH_CHECK_SQL = f"""
WITH y AS (SELECT region_code, year, CAST(sum(visits) AS BIGINT) AS visits
           FROM {_DISTINCT_VISITS} v GROUP BY ALL)
SELECT region_code, year, visits,
       visits - lag(visits) OVER (PARTITION BY region_code ORDER BY year) AS change,
       CASE WHEN lag(visits) OVER (PARTITION BY region_code ORDER BY year) <> 0
            THEN (visits - lag(visits) OVER (PARTITION BY region_code ORDER BY year))
                 / lag(visits) OVER (PARTITION BY region_code ORDER BY year) END AS growth
FROM y
"""

BUDGET_EXECUTION_CHECK_SQL = """
WITH y AS (
  SELECT year, CAST(sum(budget) AS BIGINT) AS budget,
         CAST(CASE WHEN count(*) = count(cost) THEN sum(cost) END AS BIGINT) AS cost
  FROM (SELECT DISTINCT year, budget, cost FROM annual_budget) t GROUP BY year
), s AS (SELECT *, CASE WHEN budget <> 0 THEN cost / budget END AS cost_share FROM y)
SELECT CAST(year AS INTEGER) AS year, budget, cost, cost_share,
       cost_share - lag(cost_share) OVER (ORDER BY year) AS share_change
FROM s
"""

REQUESTS_BY_WEEKDAY_HOUR_CHECK_SQL = """
SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
       count(*) AS requests, CAST(sum(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS completed
FROM portal_users WHERE created_at IS NOT NULL GROUP BY ALL
"""
