"""Each table operator applied to the stored tables the way the pipelines
apply it, as a job of (spark, tables_root).

These jobs exercise one operator at a time over whole tables; they are the
building blocks the pipelines in :mod:`indicata.jobs` compose.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata import functions as fn
from indicata import jobs
from indicata.operators import clean, lookup, profile, reshape
from indicata.plans import cleaning, currency, panel, staging
from indicata.session import scratch_path
from indicata.sources import csv as csv_io
from indicata.sources import tables as t

DEBT_VALUE_COLUMNS = [cleaning.year_column(y) for y in cleaning.YEARS]
HEALTH_EXCLUDED_YEAR_TOKENS = [str(y) for y in range(2012, 2020)]
# The one correction the legacy conversion hard-codes: China's yen sign
# means renminbi.
CHINA_OVERRIDE = ("China", "CNY")


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return t.read_table(spark, root, name)


def _debt_kept(spark: SparkSession, root: str) -> DataFrame:
    debt = _read(spark, root, t.DEBT_INDICATORS)
    return clean.drop_incomplete_rows(clean.select_columns(debt, list(cleaning.DEBT_IDS) + DEBT_VALUE_COLUMNS))


def _food_used(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.food_used_rows(_read(spark, root, t.FOOD_PRICES))


# ---------------------------------------------------------------- sinks and staged reads


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write food_yearly as CSV in parallel, then read the folder back."""
    path = scratch_path(spark, "csv_sink")
    csv_io.csv_sink(jobs.food_yearly(spark, root), path)
    return csv_io.csv_scan_staged(spark, path)


def csv_sink_single(spark: SparkSession, root: str) -> DataFrame:
    """Write food_yearly as one CSV part file, then read it back."""
    path = scratch_path(spark, "csv_sink_single")
    csv_io.csv_sink(jobs.food_yearly(spark, root), path, single_file=True)
    return csv_io.csv_scan_staged(spark, path)


def csv_scan_staged(spark: SparkSession, root: str) -> DataFrame:
    """Stage the three cleaned tables, then read the debt stage back with
    inferred types (Year returns as an integer)."""
    out_dir = scratch_path(spark, "staged_scan")
    staging.write_stages(
        _read(spark, root, t.DEBT_INDICATORS),
        _read(spark, root, t.HEALTH_INDICATORS),
        _read(spark, root, t.FOOD_PRICES),
        out_dir,
    )
    return csv_io.csv_scan_staged(spark, os.path.join(out_dir, "debt_long"))


# ---------------------------------------------------------------- projections


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    debt = _read(spark, root, t.DEBT_INDICATORS)
    return clean.select_columns(debt, list(cleaning.DEBT_IDS) + DEBT_VALUE_COLUMNS)


def drop_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_columns(_read(spark, root, t.FOOD_PRICES), ["Date"])


def drop_columns_matching(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_columns_matching(_read(spark, root, t.HEALTH_INDICATORS), HEALTH_EXCLUDED_YEAR_TOKENS)


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    return clean.rename_columns(_read(spark, root, t.DEBT_INDICATORS), cleaning.DEBT_NAMES)


def rename_ignore_case(spark: SparkSession, root: str) -> DataFrame:
    return clean.rename_ignore_case(jobs.food_yearly(spark, root), "country name", "Country")


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    food = _read(spark, root, t.FOOD_PRICES)
    return clean.derive_columns(food, {"Year": fn.year_prefix("Date")})


# ---------------------------------------------------------------- filters


def drop_incomplete_rows(spark: SparkSession, root: str) -> DataFrame:
    return _debt_kept(spark, root)


def filter_nonzero(spark: SparkSession, root: str) -> DataFrame:
    long = reshape.unpivot_listed(_debt_kept(spark, root), list(cleaning.DEBT_IDS), DEBT_VALUE_COLUMNS, "Year", "Amount")
    return clean.filter_nonzero(long, "Amount")


def exclude_value(spark: SparkSession, root: str) -> DataFrame:
    return clean.exclude_value(_read(spark, root, t.HEALTH_INDICATORS), "series_name", cleaning.STUNTING_SERIES)


def exclude_pattern(spark: SparkSession, root: str) -> DataFrame:
    return clean.exclude_pattern(_read(spark, root, t.FOOD_PRICES), "Date", "2023|2024")


def exclude_substrings(spark: SparkSession, root: str) -> DataFrame:
    return clean.exclude_substrings(_read(spark, root, t.FOOD_PRICES), "Date", cleaning.EXCLUDED_DATE_TOKENS)


def drop_sentinel_rows(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_sentinel_rows(_read(spark, root, t.HEALTH_INDICATORS), cleaning.SENTINEL)


# ---------------------------------------------------------------- reshaping


def unpivot_rest(spark: SparkSession, root: str) -> DataFrame:
    return reshape.unpivot_rest(_debt_kept(spark, root), list(cleaning.DEBT_IDS), "Year", "Value")


def unpivot_listed(spark: SparkSession, root: str) -> DataFrame:
    health = clean.drop_columns_matching(_read(spark, root, t.HEALTH_INDICATORS), HEALTH_EXCLUDED_YEAR_TOKENS)
    ids = health.columns[:4]
    return reshape.unpivot_listed(health, ids, DEBT_VALUE_COLUMNS, "Year", "Value")


def stack_years(spark: SparkSession, root: str) -> DataFrame:
    mapping = {str(y): cleaning.year_column(y) for y in cleaning.YEARS}
    return reshape.stack_years(_debt_kept(spark, root), mapping, "Year", "Value")


# ---------------------------------------------------------------- joins


def group_mean(spark: SparkSession, root: str) -> DataFrame:
    return reshape.group_mean(_food_used(spark, root), ["country", "Year"], "local_price", "local_price_mean")


def join_group_stat(spark: SparkSession, root: str) -> DataFrame:
    """The row that stands for each country and year, with the mean of them all."""
    kept = dedup_by_key(spark, root).select("row_id", "country", "Year", "local_price")
    return reshape.join_group_stat(kept, group_mean(spark, root), ["country", "Year"])


def join_panel(spark: SparkSession, root: str) -> DataFrame:
    health = jobs.health_long(spark, root).withColumnRenamed("Amount", "Value[HEALTH]")
    debt = jobs.debt_long(spark, root).withColumnRenamed("Amount", "Value[DEBT]")
    return reshape.join_panel([jobs.food_yearly(spark, root), health, debt], panel.KEYS)


def join_with_suffixes(spark: SparkSession, root: str) -> DataFrame:
    food_health = reshape.join_panel([jobs.food_yearly(spark, root), jobs.health_long(spark, root)], panel.KEYS)
    return reshape.join_with_suffixes(food_health, jobs.debt_long(spark, root), panel.KEYS)


def lookup_currency_code(spark: SparkSession, root: str) -> DataFrame:
    food = _read(spark, root, t.FOOD_PRICES).select("row_id", "country", "local_currency")
    return lookup.lookup_currency_code(food, _read(spark, root, t.CURRENCY_SYMBOLS))


def lookup_rate(spark: SparkSession, root: str) -> DataFrame:
    coded = jobs.currency_code_lookup(spark, root).select("row_id", "code")
    return lookup.lookup_rate(coded, currency.rates_from_snapshot(_read(spark, root, t.FX_SNAPSHOTS)))


def convert_currency(spark: SparkSession, root: str) -> DataFrame:
    coded = currency.with_currency_code(
        jobs.food_yearly(spark, root),
        _read(spark, root, t.CURRENCY_SYMBOLS),
        _read(spark, root, t.CURRENCY_OVERRIDES),
        "Country Name",
    )
    rates = currency.rates_from_snapshot(_read(spark, root, t.FX_SNAPSHOTS))
    return currency.convert_currency(coded, rates, panel.PRICE_COLUMNS, "code")


# ---------------------------------------------------------------- grouping and reports


def dedup_by_key(spark: SparkSession, root: str) -> DataFrame:
    return reshape.first_row_per_key(_food_used(spark, root), ["country", "Year"], "row_id")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    food = panel.in_panel(*jobs.panel_sides(spark, root))
    return reshape.distinct_rows(food.select(clean.q("Country Name"), "label", "local_price", "Year"))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_values(panel.in_panel(*jobs.panel_sides(spark, root)), "local_currency")


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    prof = profile.profile_columns(_read(spark, root, t.FOOD_PRICES))
    return prof.select(F.col("position").cast("int"), "column_name", "data_type", "non_null", "rows")


def sort_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.sort_rows(jobs.food_yearly(spark, root), ["Country Name", "Year"])


def first_rows(spark: SparkSession, root: str) -> DataFrame:
    return profile.first_rows(jobs.food_yearly(spark, root), ["Country Name", "Year"], 5)


# ---------------------------------------------------------------- scalar functions


def year_prefix(spark: SparkSession, root: str) -> DataFrame:
    food = _read(spark, root, t.FOOD_PRICES)
    return food.select("row_id", "Date", fn.year_prefix("Date").alias("Year"))


def _health_year_cells(spark: SparkSession, root: str) -> DataFrame:
    health = _read(spark, root, t.HEALTH_INDICATORS)
    year_columns = [c for c in health.columns if c.startswith("yr")]
    return reshape.unpivot_listed(health, ["series_code", "country_code"], year_columns, "column", "cell")


def extract_digits(spark: SparkSession, root: str) -> DataFrame:
    cells = _health_year_cells(spark, root)
    return cells.select("series_code", "country_code", "column", fn.extract_digits("column").alias("Year"))


def cast_strict(spark: SparkSession, root: str) -> DataFrame:
    cells = _health_year_cells(spark, root)
    return cells.select(
        "series_code", "country_code", "column", fn.cast_strict(fn.extract_digits("column"), "bigint").alias("Year")
    )


def cast_or_null(spark: SparkSession, root: str) -> DataFrame:
    cells = _health_year_cells(spark, root)
    return cells.select("series_code", "country_code", "column", "cell", fn.cast_or_null("cell").alias("value"))


def _exact_means(spark: SparkSession, root: str) -> DataFrame:
    """Means whose cents do not depend on the order in which rows are added."""
    groups = _food_used(spark, root).groupBy("country", "Year")
    return groups.agg(reshape.exact_mean("local_price").alias("local_price_mean"))


def round_half_even(spark: SparkSession, root: str) -> DataFrame:
    means = _exact_means(spark, root)
    return means.withColumn("local_price_mean", fn.round_half_even("local_price_mean", 2))


def round_half_up(spark: SparkSession, root: str) -> DataFrame:
    means = _exact_means(spark, root)
    return means.withColumn("local_price_mean", fn.round_half_up("local_price_mean", 2))


def pick_by_key(spark: SparkSession, root: str) -> DataFrame:
    stacked = stack_years(spark, root)
    mapping = {str(y): cleaning.year_column(y) for y in cleaning.YEARS}
    picked = stacked.withColumn("Value", fn.pick_by_key("Year", mapping, "Value").cast("double"))
    return picked.select("country_name", "counterpart_area_code", "series_code", "Year", "Value")


def override_where(spark: SparkSession, root: str) -> DataFrame:
    coded = lookup_currency_code(spark, root)
    country, code = CHINA_OVERRIDE
    return coded.withColumn("code", fn.override_where("symbol_code", F.col("country") == country, code))


def divide_by_rate(spark: SparkSession, root: str) -> DataFrame:
    food = _read(spark, root, t.FOOD_PRICES).select("row_id", "country", "local_currency", "local_price")
    coded = currency.with_currency_code(
        food, _read(spark, root, t.CURRENCY_SYMBOLS), _read(spark, root, t.CURRENCY_OVERRIDES), "country"
    )
    rated = lookup.lookup_rate(coded, currency.rates_from_snapshot(_read(spark, root, t.FX_SNAPSHOTS)))
    return rated.select("row_id", "code", "rate", fn.divide_by_rate("local_price", "rate").alias("local_price_usd"))
