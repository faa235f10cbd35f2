"""Queries without exact SQL, checked against brute-force results."""

import math

import pytest

from citaflow.jobs import accounts, analyses
from tests.helpers import duck, scale_dir

_NORM = """CASE WHEN replace(replace(national_id, ' ', ''), '-', '') IN ('', '000000000') THEN NULL
               ELSE replace(replace(national_id, ' ', ''), '-', '') END"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    path = scale_dir(request.param)
    return path, duck(path)


def test_distinct_applicants_within_five_percent(spark, data):
    path, con = data
    exact = dict(con.execute(f"""
        SELECT year(u.created_at), count(DISTINCT {_NORM})
        FROM portal_users u JOIN identity_docs i ON i.id = u.id
        WHERE u.created_at IS NOT NULL AND {_NORM} IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.year: r.distinct_ids for r in
           accounts.approx_distinct_national_ids_per_year_job(spark, path).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


def test_age_quantiles_within_one_percent_of_rank(spark, data):
    path, con = data
    got = {r.status: r for r in accounts.age_quantiles_by_status_job(spark, path).collect()}
    for status, flag in (("Completo", "= 1"), ("Incompleto", "IS DISTINCT FROM 1")):
        ages = sorted(a for (a,) in con.execute(f"""
            SELECT i.age FROM portal_users u JOIN identity_docs i ON i.id = u.id
            WHERE u.created_at IS NOT NULL AND i.age IS NOT NULL AND u.is_active {flag}""").fetchall())
        n = len(ages)
        for q, value in ((0.5, got[status].p50), (0.9, got[status].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(ages) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_forecast_holds_out_about_thirty_percent_and_returns_its_input(spark):
    path = scale_dir("sf0.01")
    rows = analyses.profit_forecast_job(spark, path).collect()
    con = duck(path)
    total = con.execute(f"SELECT count(*) FROM ({analyses.FORECAST_TRAIN_TEST_SPLIT_CHECK_SQL}) t").fetchone()[0]
    assert 0.2 * total <= len(rows) <= 0.4 * total
    assert all(math.isclose(r.prediction, r.profit, rel_tol=1e-6) for r in rows)
