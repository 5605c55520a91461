"""Each job against its reference SQL, evaluated by DuckDB over the same
stored tables: same columns, same rows as a multiset."""

import pytest

from compare import assert_same_rows, duck_rows, spark_rows, spark_types_of
from indicata import jobs
from indicata.plans import audits_sql, cleaning_sql, currency_sql, facts_sql, panel_sql, prices_sql, revisions_sql

CASES = {
    "debt_long": cleaning_sql.DEBT_LONG_SQL,
    "health_long": cleaning_sql.HEALTH_LONG_SQL,
    "food_yearly": cleaning_sql.FOOD_YEARLY_SQL,
    "food_yearly_by_label": cleaning_sql.FOOD_YEARLY_BY_LABEL_SQL,
    "food_revision_effect": cleaning_sql.FOOD_REVISION_EFFECT_SQL,
    "commodity_price_comparison": prices_sql.COMMODITY_PRICE_COMPARISON_SQL,
    "release_price_changes": currency_sql.RELEASE_PRICE_CHANGES_SQL,
    "food_price_index": prices_sql.FOOD_PRICE_INDEX_SQL,
    "food_price_anomalies": prices_sql.FOOD_PRICE_ANOMALIES_SQL,
    "country_year_facts": facts_sql.COUNTRY_YEAR_FACTS_SQL,
    "country_peers": facts_sql.COUNTRY_PEERS_SQL,
    "health_series_filled": facts_sql.HEALTH_SERIES_FILLED_SQL,
    "debt_quarantine": cleaning_sql.DEBT_QUARANTINE_SQL,
    "health_quarantine": cleaning_sql.HEALTH_QUARANTINE_SQL,
    "food_quarantine": cleaning_sql.FOOD_QUARANTINE_SQL,
    "staged_cleaning_run": cleaning_sql.STAGED_CLEANING_RUN_SQL,
    "rates_from_snapshot": currency_sql.RATES_FROM_SNAPSHOT_SQL,
    "rates_history": currency_sql.RATES_HISTORY_SQL,
    "missing_rate_codes": currency_sql.MISSING_RATE_CODES_SQL,
    "snapshot_failures": currency_sql.SNAPSHOT_FAILURES_SQL,
    "currency_code_lookup": currency_sql.CURRENCY_CODE_LOOKUP_SQL,
    "rate_calendar": currency_sql.RATE_CALENDAR_SQL,
    "rate_code_changes": currency_sql.RATE_CODE_CHANGES_SQL,
    "food_prices_usd_asof": currency_sql.FOOD_PRICES_USD_ASOF_SQL,
    "food_yearly_usd_asof": currency_sql.FOOD_YEARLY_USD_ASOF_SQL,
    "food_price_yoy": currency_sql.FOOD_PRICE_YOY_SQL,
    "panel_coverage": panel_sql.PANEL_COVERAGE_SQL,
    "food_yearly_usd": panel_sql.FOOD_YEARLY_USD_SQL,
    "panel_local": panel_sql.PANEL_LOCAL_SQL,
    "panel_usd": panel_sql.PANEL_USD_SQL,
    "food_report": panel_sql.FOOD_REPORT_SQL,
    "debt_report": panel_sql.DEBT_REPORT_SQL,
    "panel_currency_audit": panel_sql.PANEL_CURRENCY_AUDIT_SQL,
    "panel_profile": panel_sql.PANEL_PROFILE_SQL,
    "price_health_correlation": panel_sql.PRICE_HEALTH_CORRELATION_SQL,
    "raw_tables_profile": audits_sql.RAW_TABLES_PROFILE_SQL,
    "currency_first_seen": audits_sql.CURRENCY_FIRST_SEEN_SQL,
    "food_duplicate_rows": audits_sql.FOOD_DUPLICATE_ROWS_SQL,
    "food_label_catalog": audits_sql.FOOD_LABEL_CATALOG_SQL,
    "country_identity_conflicts": audits_sql.COUNTRY_IDENTITY_CONFLICTS_SQL,
    "country_name_mismatch": audits_sql.COUNTRY_NAME_MISMATCH_SQL,
    "ambiguous_symbol_usage": audits_sql.AMBIGUOUS_SYMBOL_USAGE_SQL,
    "health_sentinel_audit": audits_sql.HEALTH_SENTINEL_AUDIT_SQL,
    "food_late_arrivals": audits_sql.FOOD_LATE_ARRIVALS_SQL,
    "food_price_monthly": audits_sql.FOOD_PRICE_MONTHLY_SQL,
    "food_latest_revision": revisions_sql.FOOD_LATEST_REVISION_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, duck, sf001):
    df = getattr(jobs, name)(spark, sf001)
    expected = duck.sql(CASES[name]).description
    assert df.columns == [d[0] for d in expected]
    assert [t for _, t in df.dtypes] == spark_types_of(expected)
    assert_same_rows(spark_rows(df), duck_rows(duck, CASES[name]), name)
