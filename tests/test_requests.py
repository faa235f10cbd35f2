"""Looking back over ordered rows, and estimates within their bounds."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from citaflow.jobs.requests import applicants_by_period_job, frequent_email_domains_job
from citaflow.operators.ordered import latest_before, looking_back
from citaflow.plans import requests as rq
from citaflow.sources.tables import read_table
from tests.helpers import scale_dir


@pytest.fixture
def many_partitions(spark):
    names = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "13"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_looking_back_when_one_key_fills_many_partitions(spark, many_partitions):
    rng = random.Random(3)
    keys = [None] * 9 + ["a"] * 5 + ["hot"] * 200 + ["z"] * 3 + ["y"]
    rows = [(key, place, rng.choice([None, *range(9)])) for place, key in enumerate(rng.sample(keys, len(keys)))]
    frame = spark.createDataFrame(rows, "key string, place int, value int").repartition(5)
    value = F.col("value")
    for own in (False, True):
        for falling in (False, True):
            found = looking_back(frame, ["key"], [F.desc("place") if falling else "place"], own, total=("sum", value), most=("max", value), latest=("last", value))
            results = {row.place: (row.total, row.most, row.latest) for row in found.collect()}
            seen = defaultdict(list)
            for key, place, number in sorted(rows, key=lambda row: row[1], reverse=falling):
                before = seen[key]
                if own:
                    before.append(number)
                known = [item for item in before if item is not None]
                assert results[place] == (sum(known), max(known, default=None), known[-1] if known else None)
                if not own:
                    before.append(number)
    assert looking_back(frame.limit(0), ["key"], ["place"], total=("sum", value)).count() == 0


def test_the_state_at_that_moment(spark, many_partitions):
    rng = random.Random(5)
    states = [(rng.choice([1, 1, 1, 2, None]), rng.randrange(40), number) for number in range(120)]
    events = [(rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(-2, 45)]), number, "clash") for number in range(90)]
    found = latest_before(
        spark.createDataFrame(events, "account int, at int, number int, id string"),
        spark.createDataFrame(states + states[:9], "id int, since int, number int"), "account", "at", "id", ["since", "number"],
    ).collect()
    assert len(found) == len(events)
    for row in found:
        known = [(since, number) for key, since, number in states if key == row.account is not None and row.at is not None and since <= row.at]
        assert (row.state and (row.state.since, row.state.number)) == max(known, default=None)


def test_episodes_and_overlaps_of_one_busy_account(spark, many_partitions):
    from tests.helpers import duck, spark_rows, sql_rows
    from citaflow.jobs.requests import OVERLAPPING_REQUESTS_CHECK_SQL, REQUEST_EPISODES_CHECK_SQL

    log = read_table(spark, scale_dir(), "service_requests").withColumn("account_id", F.when(F.col("account_id") % 3 != 0, 7).otherwise(F.col("account_id")))
    con = duck(scale_dir())
    con.execute("CREATE TABLE log AS SELECT * REPLACE (CASE WHEN account_id % 3 <> 0 THEN 7 ELSE account_id END AS account_id) FROM service_requests")
    for plan, sql in ((rq.overlapping_requests, OVERLAPPING_REQUESTS_CHECK_SQL), (rq.request_episodes, REQUEST_EPISODES_CHECK_SQL)):
        assert spark_rows(plan(log)) == sql_rows(con, sql.replace("service_requests", "log"))


def test_applicants_of_every_period(spark):
    requests = read_table(spark, scale_dir("sf0.01"), "service_requests")
    exact = defaultdict(set)
    for row in requests.where("account_id IS NOT NULL AND requested_at IS NOT NULL").select("account_id", F.to_date("requested_at").alias("day")).distinct().collect():
        first = row.day.replace(day=1)
        for period, day in (("month", first), ("quarter", first.replace(month=(first.month - 1) // 3 * 3 + 1)), ("year", first.replace(month=1)), ("all", None)):
            exact[period, day].add(row.account_id)
    earliest = requests.where("account_id IS NOT NULL").agg(F.to_date(F.min("requested_at"))).first()[0]
    exact["all", earliest] = exact.pop(("all", None))
    found = {(row.period, row.first_day): row.accounts for row in applicants_by_period_job(spark, scale_dir("sf0.01")).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - len(accounts)) <= 0.05 * len(accounts) for key, accounts in exact.items())


def test_summaries_of_new_days_are_added_without_the_old_requests(spark):
    requests = read_table(spark, scale_dir(), "service_requests")
    late = F.col("request_id") % 3 == 0
    parts = [rq.daily_applicants(part) for part in (requests.where("year(requested_at) < 2022"), requests.where("year(requested_at) >= 2022"), requests.where(late))]
    together = rq.applicants_by_period(parts[0].union(parts[1]).union(parts[2]))
    assert sorted(together.collect()) == sorted(rq.applicants_by_period(rq.daily_applicants(requests)).collect())


def within_bounds(found, exact):
    for year, domains in exact.items():
        everyone = sum(domains.values())
        for domain, accounts in domains.items():
            listed = found.get((year, domain))
            assert listed is not None or accounts < 0.01 * everyone
            assert listed is None or (accounts >= 0.009 * everyone and abs(listed - accounts) <= 0.001 * everyone)
    assert {domain for _, domain in found} <= {domain for domains in exact.values() for domain in domains}


def test_frequent_domains(spark):
    exact = defaultdict(Counter)
    for row in read_table(spark, scale_dir("sf0.01"), "portal_users").where("created_at IS NOT NULL AND email LIKE '%@%'").collect():
        domain = row.email.rpartition("@")[2].lower().strip(" ")
        if domain:
            exact[row.created_at.year][domain] += 1
    found = {(row.year, row.domain): row.accounts for row in frequent_email_domains_job(spark, scale_dir("sf0.01")).collect()}
    within_bounds(found, exact)


def test_more_domains_than_counters(spark):
    # Made-up addresses: 150,000 domains that occur once, and 60 frequent ones around the limit.
    number = F.col("id")
    domain = F.when(number % 2 == 0, F.concat(F.lit("one"), number)).otherwise(F.concat(F.lit("Many"), F.floor(F.sqrt((number / 2) % 3600).cast("double"))))
    users = spark.range(300_000).repartition(16).select(
        F.concat(F.lit("a@b@"), domain, F.lit(".test ")).alias("email"), F.lit("2020-05-05").cast("timestamp_ntz").alias("created_at")
    )
    exact = Counter()
    for row in users.groupBy("email").count().collect():
        exact[row.email.rpartition("@")[2].lower().strip()] += row["count"]
    within_bounds({(row.year, row.domain): row.accounts for row in rq.frequent_email_domains(users).collect()}, {2020: exact})
