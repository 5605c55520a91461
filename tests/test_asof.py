"""The daily-calendar as-of lookup against a brute-force as-of search."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.operators.asof import asof_lookup, daily_calendar

D0 = dt.date(2020, 1, 1)
CHANGE = st.tuples(st.sampled_from(["AAA", "BBB", "CCC"]), st.integers(0, 40), st.integers(1, 999))
FACT = st.tuples(st.sampled_from(["AAA", "BBB", "CCC", "ZZZ", None]), st.integers(-5, 60))


def brute_force(changes, facts):
    out = set()
    for i, (code, offset) in enumerate(facts):
        day = D0 + dt.timedelta(days=offset)
        best = None
        for c_code, c_offset, value in changes:
            c_day = D0 + dt.timedelta(days=c_offset)
            if c_code == code and c_day <= day and (best is None or c_day > best[0]):
                best = (c_day, value)
        out.add((i, best[1] if best else None))
    return out


@settings(max_examples=10, deadline=None)
@given(st.lists(CHANGE, min_size=1, max_size=12, unique_by=lambda c: (c[0], c[1])), st.lists(FACT, min_size=1, max_size=15))
def test_asof_lookup_matches_brute_force(spark, changes, facts):
    # Changes and facts generated for the test; one change per code and day.
    end_day = D0 + dt.timedelta(days=max(c[1] for c in changes))
    ch = spark.createDataFrame(
        [(code, D0 + dt.timedelta(days=o), v) for code, o, v in changes], "code string, day date, value int"
    )
    calendar = daily_calendar(ch, "code", "day", ["value"], end_day)
    fx = spark.createDataFrame(
        [(i, code, D0 + dt.timedelta(days=o)) for i, (code, o) in enumerate(facts)], "i int, code string, obs date"
    )
    got = {(r["i"], r["value"]) for r in asof_lookup(fx, calendar, "code", "obs", "code", "day", end_day).collect()}
    assert got == brute_force(changes, facts)
