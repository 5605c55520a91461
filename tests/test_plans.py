"""Plan shapes: pushdown and pruning reach the scan, no Python evaluation,
no Cartesian products, and the narrow pipelines do not shuffle."""

import contextlib
import io

import pytest

from indicata import jobs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOB_NAMES = [
    "debt_long", "health_long", "food_yearly", "panel_usd", "currency_code_lookup", "rates_from_snapshot",
    "rate_calendar", "rate_code_changes", "food_prices_usd_asof", "food_duplicate_rows", "food_label_catalog",
    "food_label_count_approx", "country_identity_conflicts", "country_name_mismatch", "country_name_fuzzy_match",
    "ambiguous_symbol_usage", "health_sentinel_audit", "food_late_arrivals", "food_price_monthly",
    "price_health_correlation", "food_price_quantiles_usd_approx", "raw_tables_profile", "snapshot_failures",
]


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_evaluation_and_no_cartesian_product(name, spark, sf001):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


@pytest.mark.parametrize("name", ["debt_long", "health_long", "food_late_arrivals", "snapshot_failures"])
def test_narrow_jobs_do_not_shuffle(name, spark, sf001):
    assert "Exchange" not in plan_text(getattr(jobs, name)(spark, sf001))


def test_filters_and_projection_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.food_label_catalog(spark, sf001))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(label)]" in plan
    assert "ReadSchema: struct<row_id:bigint,country:string,label:string,loaded_at:timestamp>" in plan
    plan = plan_text(jobs.currency_first_seen(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,local_currency:string>" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    plan = plan_text(jobs.food_price_monthly(spark, sf001))
    assert plan.index("HashAggregate") < plan.index("Exchange")
    assert "partial_count" in plan and "partial_avg" in plan
