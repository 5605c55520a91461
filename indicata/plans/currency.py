"""Exchange rates and currency codes.

Rates come from saved responses of a rate service (one JSON body per
snapshot, in units per US dollar). Currency symbols in the price data map to
ISO codes through a symbol table, corrected per country by an override table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import divide_by_rate, iso_date_prefix
from indicata.operators.asof import asof_lookup, daily_calendar, latest_per_key_day
from indicata.operators.lookup import apply_overrides, bounded_broadcast, lookup_currency_code, lookup_rate, missing_codes
from indicata.sources.snapshots import parse_snapshots, successful_snapshots


def rates_history(fx: DataFrame) -> DataFrame:
    """One row per successful snapshot and key of its conversion_rates."""
    snaps = successful_snapshots(fx)
    return snaps.select(
        "snapshot_id", "fetched_at", F.explode("conversion_rates").alias("code", "rate")
    )


def latest_successful_snapshot(fx: DataFrame) -> DataFrame:
    """The successful snapshot with the largest fetched_at (ties: largest id),
    as one row. A global max_by with a partial step: each partition keeps one
    candidate, so no table-wide shuffle or sort happens."""
    snaps = successful_snapshots(fx)
    return snaps.agg(
        F.max_by(F.struct("snapshot_id", "conversion_rates"), F.struct("fetched_at", "snapshot_id")).alias("s")
    ).select("s.snapshot_id", "s.conversion_rates").filter(F.col("snapshot_id").isNotNull())


def rates_from_snapshot(fx: DataFrame) -> DataFrame:
    """(code, rate, snapshot_id) of the latest successful snapshot."""
    latest = latest_successful_snapshot(fx)
    return latest.select(F.explode("conversion_rates").alias("code", "rate"), "snapshot_id")


def missing_rate_codes(symbols: DataFrame, fx: DataFrame) -> DataFrame:
    """Codes the symbol table expects that have no non-null rate in the
    latest successful snapshot."""
    return missing_codes(symbols.select("code").distinct(), rates_from_snapshot(fx), "code")


def snapshot_failures(fx: DataFrame) -> DataFrame:
    """Snapshots without usable rates, with the service's error type."""
    return parse_snapshots(fx).filter(~F.col("successful")).select("snapshot_id", "fetched_at", "error_type")


def currency_code_lookup(food: DataFrame, symbols: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each observation's symbol to a code, then apply the country
    overrides. Both lookups are left joins on unique keys: no row is lost or
    repeated."""
    coded = lookup_currency_code(food.select("row_id", "country", "local_currency"), symbols)
    return apply_overrides(coded, overrides, "country").select(
        "row_id", "country", "local_currency", "symbol_code", "code"
    )


def with_currency_code(df: DataFrame, symbols: DataFrame, overrides: DataFrame, country_column: str) -> DataFrame:
    """Add ``code`` (symbol lookup plus override) to any table that carries
    ``local_currency`` and a country column."""
    coded = lookup_currency_code(df, symbols)
    return apply_overrides(coded, overrides, country_column).drop("symbol_code")


def convert_currency(df: DataFrame, rates: DataFrame, columns, code_column: str = "code") -> DataFrame:
    """Divide each listed money column by the row's rate once (one rate
    lookup shared by all columns). Unknown codes and zero rates give null."""
    with_rate = lookup_rate(df, rates.select("code", "rate"), code_column, "_rate")
    return with_rate.withColumns({c: divide_by_rate(F.col(c), F.col("_rate")) for c in columns}).drop("_rate")


def _present_rates(fx: DataFrame) -> DataFrame:
    """(snapshot_id, fetched_at, fetched_day, code, rate) with non-null rates."""
    snaps = successful_snapshots(fx)
    return snaps.select(
        "snapshot_id", "fetched_at", "fetched_day", F.explode("conversion_rates").alias("code", "rate")
    ).filter(F.col("rate").isNotNull())


def rate_calendar_bounds(fx: DataFrame):
    """(first_day, last_day) of the successful snapshots, in UTC."""
    row = successful_snapshots(fx).agg(F.min("fetched_day").alias("lo"), F.max("fetched_day").alias("hi")).first()
    return row["lo"], row["hi"]


def rate_calendar(fx: DataFrame, end_day=None) -> DataFrame:
    """Daily as-of rate per code: for each day from a code's first non-null
    rate to the last successful snapshot's day, the rate of the latest
    successful snapshot on or before that day holding a non-null rate for the
    code (ties: largest snapshot_id)."""
    if end_day is None:
        _, end_day = rate_calendar_bounds(fx)
    changes = latest_per_key_day(
        _present_rates(fx), "code", "fetched_day", ["rate", "snapshot_id"], ["fetched_at", "snapshot_id"]
    )
    if end_day is None:
        return changes.select(
            F.col("fetched_day").alias("day"), "code", "rate", "snapshot_id"
        ).limit(0)
    return daily_calendar(changes, "code", "fetched_day", ["rate", "snapshot_id"], end_day).select(
        "day", "code", "rate", "snapshot_id"
    )


def rate_code_changes(fx: DataFrame) -> DataFrame:
    """Codes added to or removed from the feed between consecutive
    successful snapshots (ordered by fetched_at, then snapshot_id)."""
    snaps = successful_snapshots(fx)
    # The ordering window runs over (id, time) pairs only, one per snapshot,
    # so its single sorted partition stays as small as the snapshot list.
    w = Window.orderBy("fetched_at", "snapshot_id")
    pairs = snaps.select("snapshot_id", F.lag("snapshot_id").over(w).alias("previous_snapshot_id")).filter(
        F.col("previous_snapshot_id").isNotNull()
    )
    present = _present_rates(fx).select("snapshot_id", "code")
    now = pairs.join(present, "snapshot_id")
    before = pairs.join(present.withColumnRenamed("snapshot_id", "previous_snapshot_id"), "previous_snapshot_id")
    added = now.join(before, ["snapshot_id", "previous_snapshot_id", "code"], "left_anti").withColumn(
        "change", F.lit("added")
    )
    removed = before.join(now, ["snapshot_id", "previous_snapshot_id", "code"], "left_anti").withColumn(
        "change", F.lit("removed")
    )
    return added.unionByName(removed).select("snapshot_id", "previous_snapshot_id", "code", "change")


def asof_converted(
    food: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Dated observations with their as-of code, snapshot, rate and US-dollar
    price (row_id, country, obs_date, code, snapshot_id, rate,
    local_price_usd) and the columns ``keep``; one map-side pass over the prices."""
    _, end_day = rate_calendar_bounds(fx)
    dated = food.select("row_id", "country", "local_currency", "local_price", iso_date_prefix("Date").alias("obs_date"), *keep)
    dated = dated.filter(F.col("obs_date").isNotNull())
    coded = with_currency_code(dated, symbols, overrides, "country")
    if end_day is None:
        rated = coded.withColumn("rate", F.lit(None).cast("double")).withColumn(
            "snapshot_id", F.lit(None).cast("bigint")
        )
    else:
        rated = asof_lookup(coded, rate_calendar(fx, end_day), "code", "obs_date", "code", "day", end_day)
    return rated.select(
        "row_id",
        "country",
        "obs_date",
        "code",
        "snapshot_id",
        "rate",
        divide_by_rate(F.col("local_price"), F.col("rate")).alias("local_price_usd"),
        *keep,
    )


def food_prices_usd_asof(food: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame) -> DataFrame:
    """Convert each dated observation with the rate in force on its own date.

    The observation date is the first ten characters of Date when they form
    a valid YYYY-MM-DD; other rows are left out. Rates come from the daily
    calendar, joined on (code, date); a missing code, rate or price leaves
    nulls and keeps the row.
    """
    return asof_converted(food, symbols, overrides, fx).drop("country")


def food_yearly_usd_asof(food: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame) -> DataFrame:
    """Yearly mean US-dollar price per country, each observation converted
    at the rate in force on its own date (instead of one snapshot for every
    year). Uses the dated observations of :func:`food_prices_usd_asof` that
    have a country and a converted price; Year is the observation date's
    year. The mean is unrounded.
    """
    converted = asof_converted(food, symbols, overrides, fx).filter(
        F.col("local_price_usd").isNotNull() & F.col("country").isNotNull()
    )
    return converted.groupBy("country", F.year("obs_date").cast("bigint").alias("Year")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("local_price_usd").alias("mean_usd")
    )


def food_price_yoy(yearly_usd: DataFrame) -> DataFrame:
    """Year-over-year change of each country's yearly mean US-dollar price
    (from :func:`food_yearly_usd_asof`): the previous year with data, and
    the change in percent (null for a country's first year or a zero
    previous mean). The window runs per country over its years only."""
    w = Window.partitionBy("country").orderBy("Year")
    previous_year = F.lag("Year").over(w)
    previous_mean = F.lag("mean_usd").over(w)
    change = F.try_divide(F.col("mean_usd") - previous_mean, previous_mean) * F.lit(100.0)
    return yearly_usd.select(
        "country",
        "Year",
        "mean_usd",
        previous_year.alias("previous_year"),
        previous_mean.alias("previous_mean_usd"),
        change.alias("change_pct"),
    )


def release_price_changes(
    food_used: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame, released_at: str = "2023-01-01 00:00:00 UTC"
) -> DataFrame:
    """Why yearly mean prices in US dollars differ from those of an earlier release.

    Per country and year: the rows that had landed by ``released_at`` at the rates
    known then (``usd_before``), all rows at the same old rates (``usd_new_rows``:
    the change due to late and revised rows), and all rows at today's rates
    (``usd_now``: the change due to rates). Codes without a rate in both are left out.
    """
    release = F.lit(released_at).cast("timestamp")
    old = rates_from_snapshot(fx.where(F.col("fetched_at") < release)).select("code", F.col("rate").alias("old_rate"))
    both = rates_from_snapshot(fx).select("code", "rate").join(old, "code").where("rate <> 0 and old_rate <> 0")
    coded = with_currency_code(food_used, symbols, overrides, "country")
    priced = coded.join(bounded_broadcast(both, materialize=True), "code")
    was_there = F.col("loaded_at") < release
    at_old_rate = F.col("local_price") / F.col("old_rate")
    return priced.groupBy("country", "Year").agg(
        F.count_if(was_there).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_now"),
        F.avg(F.when(was_there, at_old_rate)).alias("usd_before"),
        F.avg(at_old_rate).alias("usd_new_rows"),
        F.avg(F.col("local_price") / F.col("rate")).alias("usd_now"),
    )
