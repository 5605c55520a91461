"""With every broadcast refused (as when lookups outgrow their bound), the
jobs take their shuffle and salted paths and still return the same rows."""

import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from test_plans import plan_text

from indicata import jobs, operator_jobs
from indicata.operators import lookup
from indicata.plans import audits_sql, cleaning_sql, currency_sql, panel_sql
from indicata.plans.operator_sql import JOIN_PANEL_SQL

CASES = {
    "panel_usd": (jobs.panel_usd, panel_sql.PANEL_USD_SQL),
    "panel_local": (jobs.panel_local, panel_sql.PANEL_LOCAL_SQL),
    "join_panel": (operator_jobs.join_panel, JOIN_PANEL_SQL),
    "food_yearly": (jobs.food_yearly, cleaning_sql.FOOD_YEARLY_SQL),
    "food_prices_usd_asof": (jobs.food_prices_usd_asof, currency_sql.FOOD_PRICES_USD_ASOF_SQL),
    "food_duplicate_rows": (jobs.food_duplicate_rows, audits_sql.FOOD_DUPLICATE_ROWS_SQL),
    "price_health_correlation": (jobs.price_health_correlation, panel_sql.PRICE_HEALTH_CORRELATION_SQL),
}


@pytest.fixture()
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_ROWS", 0)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_rows_without_broadcasts(name, spark, duck, sf001, no_broadcast):
    job, sql = CASES[name]
    df = job(spark, sf001)
    assert "BroadcastHashJoin" not in plan_text(df)
    assert_same_rows(spark_rows(df), duck_rows(duck, sql), name)
