"""Plans on random inputs against plain-Python brute force.

The rows are generated for the tests: random document numbers, packed item
lists with malformed tokens, and registrations with tied times.
"""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from citaflow.plans import accounts as ac

SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

numbers = st.one_of(
    st.none(), st.just(""), st.just("000000000"), st.just(" 0-0000-0000 "),
    st.from_regex(r"[0-9]{1}-[0-9]{4}-[0-9]{4}", fullmatch=True),
    st.from_regex(r" ?[0-9]{9} ?", fullmatch=True),
)
identity_rows = st.lists(
    st.tuples(st.integers(1, 6), numbers, st.one_of(st.none(), st.integers(0, 150))),
    max_size=25,
)


def _norm(n):
    if n is None:
        return None
    m = n.replace(" ", "").replace("-", "")
    return None if m in ("", "000000000") else m


@SETTINGS
@given(rows=identity_rows)
def test_identity_dedup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id long, national_id string, age int")
    got = {r.id: (r.national_id, r.numbers, r.age) for r in ac.identity_dedup(df).collect()}
    want = {}
    for i in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == i]
        nums = {_norm(r[1]) for r in mine} - {None}
        chosen = min(nums) if nums else None
        pool = [r for r in mine if _norm(r[1]) == chosen] if chosen else mine
        ages = [r[2] for r in pool if r[2] is not None]
        want[i] = (chosen, len(nums), max(ages) if ages else None)
    assert got == want


token = st.one_of(
    st.builds(lambda t, q: f"{t}:{q}", st.sampled_from(["bolts", " Bolts", "NUTS ", "ñu"]),
              st.one_of(st.integers(0, 99).map(str), st.just(""), st.just("x"), st.just("1:2"))),
    st.sampled_from(["", "bolts"]),
)
packed = st.lists(token, min_size=1, max_size=5).map(",".join)


def _parse(tok):
    if ":" not in tok:
        return "missing_colon", None, None
    kind, rest = tok.split(":", 1)
    if rest == "":
        return None, kind, 0
    if rest.strip().lstrip("+-").isdigit():
        return None, kind, int(rest)
    return "bad_quantity", kind, None


@SETTINGS
@given(points=st.lists(
    st.tuples(st.integers(1, 60), st.one_of(st.none(), st.integers(0, 400 * 24))),
    min_size=1, max_size=30, unique_by=lambda p: p[0]))
def test_late_requests_match_brute_force(spark, points):
    base = datetime(2020, 1, 1)
    rows = [(i, base + timedelta(hours=h) if h is not None else None) for i, h in points]
    df = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    got = {r.id: r.lag_days for r in ac.late_requests(df).collect()}
    dated = sorted((i, t) for i, t in rows if t is not None)
    want = {}
    for i, t in dated:
        earlier = [u for j, u in dated if j < i]
        if earlier and max(earlier) - t > timedelta(days=30):
            want[i] = (max(earlier) - t).days
    assert got == want
