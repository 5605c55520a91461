"""Entry points: one function per job, each taking (spark, tables_root).

``tables_root`` is the folder holding the stored tables (``food_prices``,
``debt_indicators``, ``health_indicators``, ``fx_snapshots``,
``currency_symbols``, ``currency_overrides``, one parquet dataset each).
Every job returns a lazy DataFrame; jobs that must leave files behind (staged
tables, quarantines, current state) write them under the session's shared
checkpoint folder and return the written table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.plans import audits, cleaning, currency, facts, panel, prices, revisions, staging
from indicata.session import checkpoint_root, scratch_path
from indicata.sources import csv as csv_io
from indicata.sources import tables as t


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return t.read_table(spark, root, name)


def _write_side_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as parquet under the shared folder and return the
    written table (which also cuts the lineage)."""
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- cleaning


def debt_long(spark: SparkSession, root: str) -> DataFrame:
    """External debt in long form: one row per country, counterpart area, series and year."""
    return cleaning.debt_long(_read(spark, root, t.DEBT_INDICATORS))


def health_long(spark: SparkSession, root: str) -> DataFrame:
    """Health indicators in long form: one numeric row per series, country and year."""
    return cleaning.health_long(_read(spark, root, t.HEALTH_INDICATORS))


def food_yearly(spark: SparkSession, root: str) -> DataFrame:
    """One row per country and year: the year's first delivered observation and its mean price."""
    return cleaning.food_yearly(_read(spark, root, t.FOOD_PRICES))


def debt_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Debt rows the cleaning drops whole, with the number of empty needed fields; written to a side table."""
    return _write_side_table(spark, cleaning.debt_quarantine(_read(spark, root, t.DEBT_INDICATORS)), "debt_quarantine")


def health_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Health rows the cleaning drops whole, with the reason; written to a side table."""
    return _write_side_table(
        spark, cleaning.health_quarantine(_read(spark, root, t.HEALTH_INDICATORS)), "health_quarantine"
    )


def food_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Food observations the yearly reduction discards, with the first reason; all columns go to a side table."""
    written = _write_side_table(spark, cleaning.food_quarantine(_read(spark, root, t.FOOD_PRICES)), "food_quarantine")
    return written.select("row_id", "reason")


# ---------------------------------------------------------------- currency


def rates_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rates (units per USD) of the latest successful saved response."""
    return currency.rates_from_snapshot(_read(spark, root, t.FX_SNAPSHOTS))


def rates_history(spark: SparkSession, root: str) -> DataFrame:
    """Every successful saved response flattened to one row per snapshot and code."""
    return currency.rates_history(_read(spark, root, t.FX_SNAPSHOTS))


def missing_rate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes the symbol table expects that the latest successful response does not price."""
    return currency.missing_rate_codes(_read(spark, root, t.CURRENCY_SYMBOLS), _read(spark, root, t.FX_SNAPSHOTS))


def snapshot_failures(spark: SparkSession, root: str) -> DataFrame:
    """Saved responses without usable rates, with the error the service reported."""
    return currency.snapshot_failures(_read(spark, root, t.FX_SNAPSHOTS))


def currency_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's symbol resolved to a code, country overrides applied, no row lost."""
    return currency.currency_code_lookup(
        _read(spark, root, t.FOOD_PRICES),
        _read(spark, root, t.CURRENCY_SYMBOLS),
        _read(spark, root, t.CURRENCY_OVERRIDES),
    )


def rate_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Daily as-of rate per code, for joining to dated observations."""
    return currency.rate_calendar(_read(spark, root, t.FX_SNAPSHOTS))


def rate_code_changes(spark: SparkSession, root: str) -> DataFrame:
    """Codes that appear in or vanish from the feed between consecutive successful responses."""
    return currency.rate_code_changes(_read(spark, root, t.FX_SNAPSHOTS))


def food_prices_usd_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each dated observation converted at the rate in force on its own date."""
    return currency.food_prices_usd_asof(
        _read(spark, root, t.FOOD_PRICES),
        _read(spark, root, t.CURRENCY_SYMBOLS),
        _read(spark, root, t.CURRENCY_OVERRIDES),
        _read(spark, root, t.FX_SNAPSHOTS),
    )


# ---------------------------------------------------------------- panel


def _lookups(spark: SparkSession, root: str):
    return (
        _read(spark, root, t.CURRENCY_SYMBOLS),
        _read(spark, root, t.CURRENCY_OVERRIDES),
        _read(spark, root, t.FX_SNAPSHOTS),
    )


def panel_local(spark: SparkSession, root: str) -> DataFrame:
    """The country-year panel in local currency: food x health x debt."""
    return panel.panel_local(food_yearly(spark, root), health_long(spark, root), debt_long(spark, root))


def food_yearly_usd(spark: SparkSession, root: str) -> DataFrame:
    """food_yearly with codes resolved and prices converted at the latest rate."""
    return panel.food_yearly_usd(food_yearly(spark, root), *_lookups(spark, root))


def panel_usd(spark: SparkSession, root: str) -> DataFrame:
    """The converted 18-column country-year panel (the flagship job)."""
    return panel.panel_usd(
        food_yearly(spark, root), health_long(spark, root), debt_long(spark, root), *_lookups(spark, root)
    )


def panel_sides(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return panel.panel_sides(
        food_yearly(spark, root), health_long(spark, root), debt_long(spark, root), *_lookups(spark, root)
    )


def food_report(spark: SparkSession, root: str) -> DataFrame:
    """First five distinct (country, label, price, year) rows of the panel."""
    return panel.food_report(*panel_sides(spark, root))


def debt_report(spark: SparkSession, root: str) -> DataFrame:
    """First hundred distinct (country, debt series, debt value, year) rows of the panel."""
    return panel.debt_report(*panel_sides(spark, root))


def panel_currency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Currency codes in the converted panel, null included, with row counts."""
    return panel.panel_currency_audit(*panel_sides(spark, root))


def panel_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of each panel column, with the row count."""
    return panel.panel_profile(*panel_sides(spark, root))


def panel_load_export(spark: SparkSession, root: str) -> DataFrame:
    """The panel with lasting IDs, written as a CSV folder that a database load
    can read, and returned as read back from it."""
    rows = panel.panel_with_ids(*panel_sides(spark, root))
    path = scratch_path(spark, "panel_load")
    csv_io.csv_sink(rows, path)
    return csv_io.csv_scan_written(spark, path, rows.schema)


def price_health_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation across countries of yearly USD prices and each health series, per year."""
    return panel.price_health_correlation(food_yearly_usd(spark, root), health_long(spark, root))


def food_price_quantiles_usd_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of USD prices per year."""
    symbols, overrides, fx = _lookups(spark, root)
    used = cleaning.food_used_rows(_read(spark, root, t.FOOD_PRICES)).select(
        "country", "local_currency", "local_price", "Year"
    )
    coded = currency.with_currency_code(used, symbols, overrides, "country")
    priced = currency.convert_currency(coded, currency.rates_from_snapshot(fx), ["local_price"], "code")
    priced = priced.select("Year", F.col("local_price").alias("price")).filter(F.col("price").isNotNull())
    return audits.food_price_quantiles_usd(priced)


# ---------------------------------------------------------------- audits


def raw_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, row count and non-null count of every column of the three raw sources."""
    return audits.raw_tables_profile({name: _read(spark, root, name) for name in t.RAW_TABLES})


def currency_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Each exact currency symbol with its first row id and row count."""
    return audits.currency_first_seen(_read(spark, root, t.FOOD_PRICES))


def food_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Observations delivered more than once with identical content."""
    return audits.food_duplicate_rows(_read(spark, root, t.FOOD_PRICES))


def food_label_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product label per country with its row count and delivery span."""
    return audits.food_label_catalog(_read(spark, root, t.FOOD_PRICES))


def food_label_count_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct labels per country (HyperLogLog++)."""
    return audits.food_label_count_approx(_read(spark, root, t.FOOD_PRICES))


def country_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Country names and codes in the food data that do not pair one to one."""
    return audits.country_identity_conflicts(_read(spark, root, t.FOOD_PRICES))


def country_name_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Codes whose food name differs from the debt or health name."""
    return audits.country_name_mismatch(
        _read(spark, root, t.FOOD_PRICES), _read(spark, root, t.DEBT_INDICATORS), _read(spark, root, t.HEALTH_INDICATORS)
    )


def ambiguous_symbol_usage(spark: SparkSession, root: str) -> DataFrame:
    """Symbols used by several countries, with the code the symbol table gives them."""
    return audits.ambiguous_symbol_usage(_read(spark, root, t.FOOD_PRICES), _read(spark, root, t.CURRENCY_SYMBOLS))


def health_sentinel_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per health year column: counts of '..', nulls, zeros, numbers and other text."""
    return audits.health_sentinel_audit(_read(spark, root, t.HEALTH_INDICATORS))


def food_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Observations loaded more than ninety days after their date."""
    return audits.food_late_arrivals(_read(spark, root, t.FOOD_PRICES))


def food_price_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Mean local price per country and month, unrounded."""
    return audits.food_price_monthly(_read(spark, root, t.FOOD_PRICES))


# ---------------------------------------------------------------- state


def food_latest_revision(spark: SparkSession, root: str, state_path: str | None = None) -> DataFrame:
    """Merge the delivered observations into the current-state table at
    ``state_path`` and return it; without a path, into a fresh table."""
    delivery = _read(spark, root, t.FOOD_PRICES)
    path = state_path or scratch_path(spark, "food_current_state")
    revisions.upsert_latest(spark, path, delivery)
    if not revisions.newest_buckets(spark, path):
        return delivery.select(*revisions.STATE_COLUMNS).limit(0)
    return revisions.current_state(spark, path)


# ---------------------------------------------------------------- staging


def staged_tables_path(spark: SparkSession, root: str) -> str:
    """Where the staged tables of a tables root are published."""
    digest = hashlib.sha1(os.path.abspath(root).encode("utf-8")).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), f"staged-{digest}")


def staged_cleaning_run(spark: SparkSession, root: str) -> DataFrame:
    """Write the three staged CSV folders under the shared folder, in place of
    those of an earlier run over the same tables, and return (stage, rows). The
    caller's session is left running; ``python -m indicata.cli stage`` runs the
    same step as its own application and ends its session."""
    out_dir = staged_tables_path(spark, root)
    return staging.staged_cleaning_run(
        spark,
        _read(spark, root, t.DEBT_INDICATORS),
        _read(spark, root, t.HEALTH_INDICATORS),
        _read(spark, root, t.FOOD_PRICES),
        out_dir,
    )


def country_name_fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants of country names matched across the three sources."""
    return audits.country_name_fuzzy_match(
        _read(spark, root, t.FOOD_PRICES), _read(spark, root, t.DEBT_INDICATORS), _read(spark, root, t.HEALTH_INDICATORS)
    )


def food_yearly_usd_asof(spark: SparkSession, root: str) -> DataFrame:
    """Yearly mean USD price per country, each observation converted at its own date's rate."""
    return currency.food_yearly_usd_asof(
        _read(spark, root, t.FOOD_PRICES),
        _read(spark, root, t.CURRENCY_SYMBOLS),
        _read(spark, root, t.CURRENCY_OVERRIDES),
        _read(spark, root, t.FX_SNAPSHOTS),
    )


def panel_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Food, health and debt rows per country-year, and the panel rows they make."""
    return panel.panel_coverage(food_yearly(spark, root), health_long(spark, root), debt_long(spark, root))


def food_price_yoy(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of each country's as-of converted yearly mean price."""
    return currency.food_price_yoy(food_yearly_usd_asof(spark, root))


# ---------------------------------------------------------------- prices and facts


def food_yearly_by_label(spark: SparkSession, root: str) -> DataFrame:
    """food_yearly with one row per product as well, so that no mean mixes products."""
    yearly = cleaning.food_yearly(_read(spark, root, t.FOOD_PRICES), by=("country", "label"))
    return yearly.withColumnRenamed("Country Name", "country")


def food_revision_effect(spark: SparkSession, root: str) -> DataFrame:
    """How far repeated and revised deliveries shift each yearly mean price."""
    return cleaning.food_revision_effect(_read(spark, root, t.FOOD_PRICES))


def food_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index per country that compares products only with themselves."""
    return prices.food_price_index(_read(spark, root, t.FOOD_PRICES))


def food_price_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Three-month rises of the index against those usual at that time of year."""
    return prices.food_price_anomalies(food_price_index(spark, root))


def food_price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price forecast for 2025 per product, beside the price that came."""
    return prices.food_price_forecast(_read(spark, root, t.FOOD_PRICES))


def country_year_facts(spark: SparkSession, root: str) -> DataFrame:
    """Food prices, debt and health in one long table by country code."""
    return facts.country_year_facts(
        _read(spark, root, t.FOOD_PRICES),
        _read(spark, root, t.HEALTH_INDICATORS),
        _read(spark, root, t.DEBT_INDICATORS),
        *_lookups(spark, root),
    )


def country_peers(spark: SparkSession, root: str) -> DataFrame:
    """The five countries most like each one in food prices, debt and health."""
    return facts.country_peers(country_year_facts(spark, root))


def health_series_filled(spark: SparkSession, root: str) -> DataFrame:
    """Health series with the missing years between known ones filled in."""
    return facts.health_series_filled(_read(spark, root, t.HEALTH_INDICATORS))


def commodity_price_comparison(spark: SparkSession, root: str) -> DataFrame:
    """US-dollar price of a kilogram or litre of each commodity, country by country."""
    keep = ["iso3", "label", "Date", "loaded_at"]
    priced = currency.asof_converted(_read(spark, root, t.FOOD_PRICES), *_lookups(spark, root), keep)
    return prices.commodity_price_comparison(priced)


def release_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Yearly US-dollar prices against the release of 2023, with the reasons for each change."""
    used = cleaning.food_used_rows(_read(spark, root, t.FOOD_PRICES))
    return currency.release_price_changes(used, *_lookups(spark, root))
