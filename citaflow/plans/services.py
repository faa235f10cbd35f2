"""Reports on requests for single services, and on who made them.

The request log may hold a request more than once; every report counts it once.
Most requests are for a few services, so each report first adds up per service
and day, which partial aggregation does before anything is shuffled by service.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citaflow.functions.columns import normalised_national_id
from citaflow.operators.components import connected_components
from citaflow.plans.completion import decided_before, fit_completion_model


def _listed(catalogue: DataFrame, *columns: str) -> DataFrame:
    return catalogue.select("service_id", *columns).dropDuplicates(["service_id"])


def service_demand_by_year(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Requests and completed requests per requested service and year."""
    dated = requests.where("requested_at IS NOT NULL").select(
        "request_id", "service_id", F.year("requested_at").alias("year"), "is_completed"
    ).dropDuplicates(["request_id"])
    counts = dated.groupBy("service_id", "year").agg(
        F.count("*").alias("requests"), F.count_if(F.col("is_completed") == 1).alias("completed")
    )
    return counts.join(_listed(catalogue, "service"), "service_id", "left").select(
        "service_id", "service", "year", "requests", "completed"
    )


def service_waiting_times(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Median and 90th-percentile wait per service, and the share that exceeds the promised wait.

    The quantiles are exact: they are read from the counts per service and
    wait in days, which stay small however many requests there are.
    """
    waits = requests.where("is_completed = 1 AND closed_at >= requested_at").select(
        "request_id", "service_id", F.datediff("closed_at", "requested_at").alias("wait")
    ).dropDuplicates(["request_id"])
    counts = waits.groupBy("service_id", "wait").agg(F.count("*").alias("n"))
    service = Window.partitionBy("service_id")
    reached = counts.withColumn("up_to", F.sum("n").over(service.orderBy("wait"))).withColumn("all", F.sum("n").over(service))

    def shortest(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("all"), F.col("wait")))

    late = F.sum(F.when(F.col("wait") > F.col("est_days"), F.col("n")).otherwise(0)) / F.sum("n")
    return reached.join(_listed(catalogue, "service", "est_days"), "service_id").groupBy("service_id", "service", "est_days").agg(
        F.sum("n").alias("requests"), shortest(50).alias("median_days"), shortest(90).alias("p90_days"),
        F.when(F.col("est_days").isNotNull(), late).alias("late_share"),
    )


def service_backlog_by_day(requests: DataFrame) -> DataFrame:
    """Requests each service has waiting at the end of every day on which that number may change.

    Requests without a request time, or closed before it, are left out.
    """
    usable = requests.where("requested_at IS NOT NULL AND (closed_at IS NULL OR closed_at >= requested_at)").select(
        "request_id", "service_id", F.to_date("requested_at").alias("opened"), F.to_date("closed_at").alias("closed")
    ).dropDuplicates(["request_id"])
    days = usable.select("service_id", F.posexplode(F.array("opened", "closed")).alias("is_closing", "day")).where("day IS NOT NULL")
    counts = days.groupBy("service_id", "day").agg(
        F.count_if(F.col("is_closing") == 0).alias("opened"), F.count_if(F.col("is_closing") == 1).alias("closed")
    )
    so_far = Window.partitionBy("service_id").orderBy("day")
    return counts.withColumn("open_requests", F.sum(F.col("opened") - F.col("closed")).over(so_far))


def source_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Count what breaks the rules the warehouse relies on: unique keys, filled columns, references.

    ``tables`` maps table names to their rows.  Returns one row per test with
    its number of failures: repeated values, rows with NULL, or rows whose value
    the parent column lacks.
    """
    def repeated(table, column):
        return tables[table].where(F.col(column).isNotNull()).groupBy(column).count().agg(F.count_if(F.col("count") > 1))

    def missing(table, column):
        return tables[table].agg(F.count_if(F.col(column).isNull()))

    def unknown(table, column, parent, key):
        # Counting per value first keeps a value with very many rows out of the join.
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).count()
        parents = tables[parent].select(F.col(key).alias("value"))
        return values.join(parents, "value", "left_anti").agg(F.coalesce(F.sum("count"), F.lit(0)))

    tests = [
        ("unique", "service_catalog", "service_id", repeated),
        ("unique", "annual_budget", "year", repeated),
        ("unique", "identity_docs", "id", repeated),
        ("unique", "service_requests", "request_id", repeated),
        ("not_null", "portal_users", "created_at", missing),
        ("not_null", "web_links", "link", missing),
        ("relationships", "identity_docs", "id", unknown, "portal_users", "id"),
        ("relationships", "service_requests", "account_id", unknown, "portal_users", "id"),
        ("relationships", "service_requests", "service_id", unknown, "service_catalog", "service_id"),
    ]
    report = None
    for kind, table, column, count, *parent in tests:
        row = count(table, column, *parent).toDF("failures").select(
            F.lit(kind).alias("test"), F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "failures"
        )
        report = row if report is None else report.unionByName(row)
    return report


def applicant_dimension(users: DataFrame, identities: DataFrame, changes: DataFrame) -> DataFrame:
    """The applicant behind each account: accounts that share a document number or an address.

    Sharing chains over any number of accounts.  Placeholder numbers and empty
    values link nothing.  Each value links its accounts with the smallest of
    them, so a value that many accounts share makes one link for each.
    """
    accounts = users.select("id").distinct()

    def values(rows, kind, value):
        return rows.select("id", F.lit(kind).alias("kind"), value.alias("value"))

    def address(rows):
        return values(rows, "email", F.lower(F.trim("email")))

    known = (
        values(identities, "number", normalised_national_id("national_id"))
        .unionByName(address(users)).unionByName(address(changes))
        .where("value <> ''").distinct().join(accounts, "id", "left_semi")
    )
    first = known.groupBy("kind", "value").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    links = known.join(first, ["kind", "value"]).where("id <> first").select("id", "first")
    applicants = accounts.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("root", "id").alias("applicant_id")
    )
    sizes = applicants.groupBy("applicant_id").agg(F.count("*").alias("accounts"))
    return users.select("id").join(applicants, "id").join(sizes, "applicant_id").select("id", "applicant_id", "accounts")


def completion_prediction(requests: DataFrame, cutoff: datetime = datetime(2024, 1, 1)) -> DataFrame:
    """Chance of completion of every request made at or after ``cutoff``, learned from those closed before it."""
    coming = requests.dropDuplicates(["request_id"]).where(F.col("requested_at") >= F.lit(cutoff).cast("timestamp_ntz"))
    return fit_completion_model(decided_before(requests, cutoff)).predict(coming).select("request_id", "is_completed", "probability")
