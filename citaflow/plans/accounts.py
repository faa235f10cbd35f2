"""Account-level reports: data quality, identities, request volumes, samples.

Portal accounts and identity documents are the two inputs that grow with the
data.  Reports that need both first reduce the identities to one row per
account id (an aggregation that combines partially, so an id repeated many
times stays cheap) and then join on the id; the aggregate's hash
partitioning on ``id`` is reused by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citaflow.functions.columns import (
    COMPLETE,
    keyed_fraction,
    normalised_national_id,
    request_status,
)
from citaflow.operators.numbering import number_rows, running_max_before

# Quality rules a request depends on, in report order.
QUALITY_RULES = (
    "no_date",
    "no_status",
    "no_identity",
    "several_identities",
    "no_surname",
    "no_budget_year",
)

# Applicant age bands: (label, lowest age, highest age); outside 16-110 is 'invalid'.
AGE_BANDS = (
    ("16-17", 16, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, 110),
)
MIN_VALID_AGE = 16
MAX_VALID_AGE = 110

LATE_AFTER_DAYS = 30
_DAY_MICROS = 86_400_000_000


def _dated(users: DataFrame) -> DataFrame:
    return users.filter(F.col("created_at").isNotNull())


def _completed_flag() -> F.Column:
    return F.when(F.col("is_active") == 1, 1).otherwise(0)


def requests_by_year_status(users: DataFrame) -> DataFrame:
    """Dated accounts per request year and status, one count per account."""
    return _dated(users).groupBy(
        F.year("created_at").alias("year"), request_status("is_active").alias("status")
    ).agg(F.count(F.lit(1)).alias("requests"))


def monthly_request_volume(users: DataFrame) -> DataFrame:
    """Requests and completions per month, with a year-to-date running total."""
    monthly = _dated(users).groupBy(
        F.trunc(F.col("created_at").cast("date"), "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_completed_flag()).cast("long").alias("completed"),
    )
    # One row per month: the window runs over a table bounded by the calendar.
    ytd = Window.partitionBy(F.year("month")).orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("year_to_date", F.sum("requests").over(ytd))


def requests_by_weekday_hour(users: DataFrame) -> DataFrame:
    """Dated requests per weekday (1 = Monday ... 7 = Sunday) and hour of day.

    Portal load by time slot, for staffing and capacity planning; each slot
    that occurs gives one row with requests and completed requests.
    """
    dated = _dated(users)
    weekday = ((F.dayofweek("created_at") + 5) % 7 + 1).cast("int")
    return dated.groupBy(weekday.alias("weekday"), F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_completed_flag()).cast("long").alias("completed"),
    )


def identity_ages(identities: DataFrame) -> DataFrame:
    """Largest non-NULL age per account id."""
    return identities.groupBy("id").agg(F.max("age").alias("age"))


def age_band(age) -> F.Column:
    a = F.col(age) if isinstance(age, str) else age
    band = F.when(a.isNull(), F.lit("unknown")).when(
        (a < MIN_VALID_AGE) | (a > MAX_VALID_AGE), F.lit("invalid")
    )
    for label, lo, hi in AGE_BANDS:
        band = band.when(a.between(lo, hi), F.lit(label))
    return band


def completion_by_age_band(users: DataFrame, identities: DataFrame) -> DataFrame:
    """Completion rate of dated requests per applicant age band."""
    dated = _dated(users).select("id", "is_active")
    joined = dated.join(identity_ages(identities), "id", "left")
    return joined.groupBy(age_band("age").alias("band")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(_completed_flag()).cast("long").alias("completed"),
    ).withColumn("completion_rate", F.col("completed") / F.col("requests"))


def orphan_identities(users: DataFrame, identities: DataFrame) -> DataFrame:
    """Identity documents whose id names no account."""
    per_id = identities.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("national_id").alias("national_id")
    )
    return per_id.join(users.select("id"), "id", "left_anti")


def users_quality_report(
    users: DataFrame, identities: DataFrame, budget: DataFrame
) -> DataFrame:
    """Number of account rows breaking each rule; all six rules always present."""
    per_id = identities.groupBy("id").agg(F.count(F.lit(1)).alias("__idn"))
    years = budget.select(F.col("year").alias("__year"), F.lit(True).alias("__budgeted")).distinct()
    flagged = users.select("id", "created_at", "is_active", "last_name").join(
        per_id, "id", "left"
    ).join(years, F.year("created_at") == F.col("__year"), "left")
    rule = {
        "no_date": F.col("created_at").isNull(),
        "no_status": F.col("is_active").isNull(),
        "no_identity": F.col("__idn").isNull(),
        "several_identities": F.col("__idn") >= 2,
        "no_surname": F.col("last_name").isNull() | (F.trim("last_name") == ""),
        "no_budget_year": F.col("created_at").isNotNull() & F.col("__budgeted").isNull(),
    }
    counts = flagged.agg(
        *[F.sum(F.when(rule[name], 1).otherwise(0)).cast("long").alias(name) for name in QUALITY_RULES]
    )
    return counts.unpivot([], list(QUALITY_RULES), "rule", "rows").select(
        "rule", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def users_quarantine(users: DataFrame, identities: DataFrame):
    """Split accounts into request-ready rows and quarantined ones.

    Returns ``(clean, quarantined)``; ``quarantined`` has (id, reason) with
    reason 'no_date' or else 'no_identity', the first rule that applies.
    """
    known = identities.select("id").distinct().withColumn("__known", F.lit(True))
    flagged = users.join(known, "id", "left").withColumn(
        "reason",
        F.when(F.col("created_at").isNull(), F.lit("no_date")).when(
            F.col("__known").isNull(), F.lit("no_identity")
        ),
    )
    clean = flagged.filter(F.col("reason").isNull()).select(*users.columns)
    quarantined = flagged.filter(F.col("reason").isNotNull()).select("id", "reason")
    return clean, quarantined


def identity_dedup(identities: DataFrame) -> DataFrame:
    """One identity per account id.

    national_id = the smallest normalised number (spaces and dashes removed;
    empty and all-zero count as missing); numbers = distinct such numbers;
    age = the largest age among rows carrying the chosen number, or among all
    rows when there is none.  The choice is one ``min`` over an ordered
    struct, which combines partially, so an id with many rows is cheap.
    """
    norm = normalised_national_id("national_id")
    pick = F.struct(
        norm.isNull().alias("missing"),
        norm.alias("number"),
        F.col("age").isNull().alias("no_age"),
        (-F.col("age")).alias("neg_age"),
    )
    return identities.groupBy("id").agg(
        F.min(pick).alias("pick"), F.count_distinct(norm).alias("numbers")
    ).select(
        "id",
        F.col("pick.number").alias("national_id"),
        F.col("numbers").cast("long").alias("numbers"),
        (-F.col("pick.neg_age")).cast("int").alias("age"),
    )


def identity_conflicts(identities: DataFrame) -> DataFrame:
    """Accounts whose identity rows carry two or more different document numbers.

    Numbers are normalised as in :func:`identity_dedup`; one row per such
    account with the number of rows, of distinct numbers, and the smallest and
    largest number, so the conflicting pair can be reviewed.
    """
    norm = normalised_national_id("national_id")
    per_id = identities.groupBy("id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(norm).alias("numbers"),
        F.min(norm).alias("first_number"),
        F.max(norm).alias("last_number"),
    )
    return per_id.filter(F.col("numbers") >= 2).select(
        "id", "rows", F.col("numbers").cast("long").alias("numbers"), "first_number", "last_number"
    )


def late_requests(users: DataFrame, days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Dated requests more than ``days`` days older than any earlier-numbered account's.

    lag_days = whole days from the request time to the latest request time
    among dated accounts with a smaller id.
    """
    dated = _dated(users).select("id", "created_at")
    with_prior = running_max_before(dated, "id", "created_at", "__prior")
    lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("__prior"))
    return with_prior.filter(lag > F.lit(days * _DAY_MICROS)).select(
        "id", "created_at", F.floor(lag / F.lit(_DAY_MICROS)).cast("int").alias("lag_days")
    )


def _applicant_numbers(users: DataFrame, identities: DataFrame) -> DataFrame:
    dated = _dated(users).select("id", "created_at", "is_active")
    return dated.join(identities.select("id", "national_id", "age"), "id")


def approx_distinct_national_ids_per_year(
    users: DataFrame, identities: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct normalised identity numbers per request year (HyperLogLog++)."""
    rows = _applicant_numbers(users, identities).select(
        F.year("created_at").alias("year"), normalised_national_id("national_id").alias("n")
    ).filter(F.col("n").isNotNull())
    return rows.groupBy("year").agg(F.approx_count_distinct("n", rsd).alias("distinct_ids"))


def age_quantiles_by_status(
    users: DataFrame, identities: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th-percentile age per request status."""
    rows = _applicant_numbers(users, identities).filter(F.col("age").isNotNull())
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return rows.groupBy(request_status("is_active").alias("status")).agg(q.alias("q")).select(
        "status", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def request_sample(users: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible sample of accounts by hashing (seed, id)."""
    keep = keyed_fraction(seed, "id") < F.lit(fraction * 2**32)
    return users.filter(keep).select("id", "created_at", "is_active")


def user_surrogate_keys(users: DataFrame) -> DataFrame:
    """Gap-free request numbers in request-time order (undated last, ties by id)."""
    numbered = number_rows(
        users.select("id", "created_at"),
        [F.col("created_at").asc_nulls_last(), F.col("id").asc()],
        "request_no",
    )
    return numbered.select("id", "request_no")


def requests_by_creator(users: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` creating accounts by accounts created (ties by ascending id)."""
    per_creator = users.filter(F.col("created_by").isNotNull()).groupBy("created_by").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum(_completed_flag()).cast("long").alias("completed"),
    )
    order = [F.col("accounts").desc(), F.col("created_by").asc()]
    leaders = per_creator.orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_request_year(users: DataFrame) -> DataFrame:
    return users.withColumn("request_year", F.year("created_at").cast("int"))


def export_users_by_year(users: DataFrame, path: str) -> None:
    """Write accounts partitioned by request year, replacing only the years present.

    Dynamic partition overwrite leaves the folders of other years as they
    were; accounts without a request time go to the NULL partition.  Rows are
    brought together by year first, and adaptive execution splits the large
    years, so a year gets files of a useful size instead of one from every task.
    """
    (
        with_request_year(users).hint("rebalance", "request_year").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_year")
        .parquet(path)
    )


__all__ = [
    "COMPLETE",
    "QUALITY_RULES",
    "age_quantiles_by_status",
    "approx_distinct_national_ids_per_year",
    "completion_by_age_band",
    "export_users_by_year",
    "identity_conflicts",
    "identity_dedup",
    "late_requests",
    "monthly_request_volume",
    "orphan_identities",
    "request_sample",
    "requests_by_creator",
    "requests_by_weekday_hour",
    "requests_by_year_status",
    "user_surrogate_keys",
    "users_quality_report",
    "users_quarantine",
]
