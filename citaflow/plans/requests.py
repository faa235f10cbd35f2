"""The request log: what each request met when it was made, and who asks how often.

The log may hold a request more than once; unless said otherwise, each counts once.
A few accounts, such as a bulk import, may have made a large share of all requests,
so nothing here gathers an account's requests in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citaflow.functions.columns import request_status
from citaflow.operators.ordered import latest_before, looking_back

#: Days without a request after which an account's next one begins a new matter.
QUIET_DAYS = 30
#: Theory test, practical test and first licence.
LICENCE_PATH = (1, 2, 4)
#: Size of a day's summary (2 to this power registers), for a standard error under 1%.
SUMMARY_SIZE = 14
#: Counters kept for each year, and the percentage of a year's accounts that makes a domain frequent.
DOMAIN_COUNTERS = 10_000
FREQUENT_PERCENT = 0.95


def each_once(requests: DataFrame) -> DataFrame:
    """The request log without its copies."""
    return requests.dropDuplicates(["request_id"])


def request_fact(requests: DataFrame, catalogue: DataFrame, changes: DataFrame) -> DataFrame:
    """Requests for the service really asked for, with its price and the account as it was then.

    ``account_state`` is ``unknown`` when the account had no change up to the request
    time, ``deleted`` when the last one deleted it, else ``present``.
    """
    made = each_once(requests).where("requested_at IS NOT NULL").select(
        "request_id", "account_id", "service_id", "requested_at", request_status("is_completed").alias("status")
    )
    known = latest_before(made, changes, "account_id", "requested_at", "id", ["changed_at", "change_no"])
    prices = catalogue.select("service_id", F.col("price").alias("cost")).dropDuplicates(["service_id"])
    state = F.when(F.col("state").isNull(), "unknown").when(F.col("state.op") == "D", "deleted").otherwise("present")
    then = [F.when(F.col("account_state") == "present", F.col(f"state.{name}")).alias(name) for name in ("email", "is_active")]
    return known.join(prices, "service_id", "left").withColumn("account_state", state).select(
        "request_id", "account_id", "service_id", "requested_at", "status", "cost", "account_state", *then
    )


def overlapping_requests(requests: DataFrame) -> DataFrame:
    """Requests made while the same account still had others open.

    Openings and closings are put in order of time.  The sum of openings less
    closings before a request is the number still open.  The first of those is the
    earliest request that stays open for longer than now; only requests that outlast
    all before them can be that, and the one that closes next is the one.
    """
    usable = each_once(requests).where(
        "account_id IS NOT NULL AND requested_at IS NOT NULL AND (closed_at IS NULL OR closed_at > requested_at)"
    ).select("request_id", "account_id", "service_id", "requested_at", F.struct(F.col("closed_at").isNull().alias("never"), "closed_at").alias("until"))
    # At one moment, closings come before openings.
    moments = usable.select("*", F.inline(F.array(
        F.struct(F.col("requested_at").alias("at"), F.lit(1).alias("opened")),
        F.struct(F.col("until.closed_at").alias("at"), F.lit(-1).alias("opened")),
    ))).where("at IS NOT NULL")
    moment = ["at", "opened", "request_id"]
    counted = looking_back(
        moments, ["account_id"], moment, open_requests=("sum", F.col("opened")),
        longest=("max", F.when(F.col("opened") == 1, F.col("until"))),
    )
    counted = looking_back(counted, ["account_id", "service_id"], moment, same=("sum", F.col("opened"))).where("opened = 1")

    outlasts = F.col("longest").isNull() | (F.col("until") > F.col("longest"))
    asked = counted.where("open_requests > 0").select(
        "account_id", F.lit(False).alias("never"), F.col("requested_at").alias("at"), F.lit(0).alias("side"), "request_id",
        F.struct("requested_at", "open_requests", "same", "service_id").alias("request"),
    )
    lasting = counted.where(outlasts).select("account_id", "until.never", F.col("until.closed_at").alias("at"), F.lit(1).alias("side"), "request_id")
    latest_first = [F.desc("never"), F.desc("at"), "side", "request_id"]
    found = looking_back(
        asked.unionByName(lasting, allowMissingColumns=True), ["account_id"], latest_first,
        first_request_id=("last", F.when(F.col("side") == 1, F.col("request_id"))),
    )
    same = F.when(F.col("request.service_id").isNotNull(), F.col("request.same")).otherwise(0)
    return found.where("side = 0").select(
        "request_id", "account_id", "request.requested_at", "request.open_requests", same.cast("long").alias("same_service"), "first_request_id"
    )


def request_episodes(requests: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Requests of an account that follow each other within ``quiet_days``, as one row each."""
    dated = each_once(requests).where("account_id IS NOT NULL AND requested_at IS NOT NULL").select(
        "account_id", "requested_at", "request_id", "service_id", "is_completed"
    )
    order = ["requested_at", "request_id"]
    rows = looking_back(dated, ["account_id"], order, before=("last", F.col("requested_at")))
    begins = F.col("before").isNull() | (F.col("requested_at") >= F.timestamp_add("DAY", F.lit(quiet_days), F.col("before")))
    rows = looking_back(rows, ["account_id"], order, including_own=True, started_at=("last", F.when(begins, F.col("requested_at"))))
    return rows.groupBy("account_id", "started_at").agg(
        F.max("requested_at").alias("ended_at"), F.count("*").alias("requests"),
        F.count_distinct("service_id").alias("services"), F.count_if(F.col("is_completed") == 1).alias("completed"),
    )


def request_cube(requests: DataFrame) -> DataFrame:
    """Requests by service, year and status, with the totals of each service, each year and all.

    ``level`` tells a total from the requests without a service.
    """
    dated = each_once(requests).where("requested_at IS NOT NULL")
    counts = dated.groupBy("service_id", F.year("requested_at").alias("year")).agg(
        F.count_if(F.col("is_completed") == 1).alias("completed"), F.count_if(F.col("is_completed") != 1).alias("not_completed"),
        F.count_if(F.col("is_completed").isNull()).alias("undecided"), F.count("*").alias("requests"),
    )
    level = F.element_at(F.array(*map(F.lit, ("service_year", "service", "year", "all"))), F.grouping_id().cast("int") + 1)
    kinds = ("completed", "not_completed", "undecided", "requests")
    totals = counts.cube("service_id", "year").agg(level.alias("level"), *(F.sum(kind).alias(kind) for kind in kinds))
    return totals.where("requests > 0").select("level", "service_id", "year", *kinds)


def daily_applicants(requests: DataFrame) -> DataFrame:
    """A summary of the accounts that made requests on each day, of bounded size.

    Summaries combine in any order and number.  A request that is counted again, or
    arrives days later in a summary of its own, changes nothing else.
    """
    return requests.where("account_id IS NOT NULL AND requested_at IS NOT NULL").groupBy(
        F.to_date("requested_at").alias("day")
    ).agg(F.hll_sketch_agg("account_id", SUMMARY_SIZE).alias("accounts"))


def applicants_by_period(summaries: DataFrame) -> DataFrame:
    """Different accounts with requests in each month, quarter and year and in all, from daily summaries."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.min("day").alias("day"), F.hll_union_agg("accounts").alias("accounts")
    )
    periods = F.explode(F.create_map(
        F.lit("month"), F.col("month"), F.lit("quarter"), F.trunc("month", "quarter"), F.lit("year"), F.trunc("month", "year"),
        F.lit("all"), F.lit(None).cast("date"),
    )).alias("period", "first_day")
    return months.select(periods, "day", "accounts").groupBy("period", "first_day").agg(
        F.min("day").alias("day"), F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("estimate")
    ).select("period", F.coalesce("first_day", "day").alias("first_day"), F.col("estimate").alias("accounts"))


def frequent_email_domains(users: DataFrame) -> DataFrame:
    """The most frequent email domains of each request year, with their number of accounts.

    Each year keeps :data:`DOMAIN_COUNTERS` counters, whatever the number of domains.
    Numbers are off by less than 0.1% of the year's accounts, and exact while a year
    has no more domains than counters.
    """
    domain = F.trim(F.lower(F.substring_index("email", "@", -1)))
    rows = users.where("created_at IS NOT NULL AND contains(email, '@')").select(F.year("created_at").alias("year"), domain.alias("domain"))
    # A domain with this share is among so many at most.
    listed = int(100 / FREQUENT_PERCENT) + 10
    years = rows.where("domain <> ''").groupBy("year").agg(
        F.count("*").alias("all"), F.expr(f"approx_top_k(domain, {listed}, {DOMAIN_COUNTERS})").alias("domains")
    )
    found = years.select("year", "all", F.inline("domains")).where(F.col("count") * 100 >= F.col("all") * FREQUENT_PERCENT)
    return found.select("year", F.col("item").alias("domain"), F.col("count").alias("accounts"))


def licence_path_by_year(requests: DataFrame, path: tuple[int, int, int] = LICENCE_PATH) -> DataFrame:
    """How many learners of each year get from theory test to practical test and licence, and how fast.

    ``path`` has the three services.  A step counts when it was attended after the one
    before; the days are medians, the smallest that at least half needed.
    """
    attended = requests.where("is_completed = 1 AND account_id IS NOT NULL AND closed_at IS NOT NULL").where(
        F.col("service_id").isin(*path)
    ).select("account_id", "service_id", "closed_at")

    def earliest(service: int, name: str, after: DataFrame | None = None, since: str | None = None) -> DataFrame:
        rows = attended.where(F.col("service_id") == service)
        if after is not None:
            rows = rows.join(after, "account_id").where(F.col("closed_at") > F.col(since))
        return rows.groupBy("account_id").agg(F.min("closed_at").alias(name))

    theory = earliest(path[0], "theory")
    practical = earliest(path[1], "practical", theory, "theory")
    licence = earliest(path[2], "licence", practical, "practical")
    learners = theory.join(practical, "account_id", "left").join(licence, "account_id", "left").select(
        F.year("theory").alias("year"), F.datediff("practical", "theory").alias("to_practical"), F.datediff("licence", "practical").alias("to_licence")
    )

    # Counted per number of days first, so that the medians are exact and no year is gathered.
    def median(days: str) -> DataFrame:
        counts = learners.where(F.col(days).isNotNull()).groupBy("year", days).agg(F.count("*").alias("n"))
        year = Window.partitionBy("year")
        reached = counts.withColumn("up_to", F.sum("n").over(year.orderBy(days))).withColumn("all", F.sum("n").over(year))
        return reached.where("2 * up_to >= all").groupBy("year").agg(F.min(days).alias(f"days_{days}"))

    counts = learners.groupBy("year").agg(
        F.count("*").alias("learners"), F.count("to_practical").alias("practical"), F.count("to_licence").alias("licensed")
    )
    return counts.join(median("to_practical"), "year", "left").join(median("to_licence"), "year", "left")
