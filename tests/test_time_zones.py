"""Calendar dates come from UTC instants, whatever the session time zone."""

import pytest

from indicata import jobs

NAMES = ["rate_calendar", "food_late_arrivals", "food_prices_usd_asof", "rate_code_changes", "food_yearly_usd_asof"]


@pytest.fixture()
def far_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield
    spark.conf.set("spark.sql.session.timeZone", previous)


def _rows(df):
    cols = [c for c, kind in df.dtypes if kind != "timestamp"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("name", NAMES)
def test_same_dates_in_any_session_time_zone(name, spark, sf001, request):
    utc = _rows(getattr(jobs, name)(spark, sf001))
    request.getfixturevalue("far_time_zone")
    assert _rows(getattr(jobs, name)(spark, sf001)) == utc
