"""Indicators in long form by country code.

The panel joins its sources on country names, so a country spelled in two ways
is lost and every value is repeated for each value of the others. Here each
source adds its own rows under the country's code instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import cast_or_null, divide_by_rate
from indicata.operators.clean import q
from indicata.operators.lookup import lookup_rate
from indicata.plans import cleaning
from indicata.plans.currency import rates_from_snapshot, with_currency_code

HEALTH_YEARS = tuple(range(2012, 2023))


def _fact(df: DataFrame, source: str, code: str, series: str | None, area: str | None, value: str) -> DataFrame:
    none = F.lit(None).cast("string")
    return df.select(
        q(code).alias("country_code"),
        "Year",
        F.lit(source).alias("source"),
        (q(series) if series else none).alias("series_code"),
        (q(area) if area else none).alias("area_code"),
        q(value).alias("value"),
    )


def country_year_facts(
    food: DataFrame,
    health: DataFrame,
    debt: DataFrame,
    symbols: DataFrame,
    overrides: DataFrame,
    fx: DataFrame,
    years: Sequence[int] = cleaning.YEARS,
) -> DataFrame:
    """One row per country code, year and indicator: the mean food price in US
    dollars, each debt amount and each health value. Equal rows appear once, and a
    country that one source lacks keeps its rows from the others."""
    used = cleaning.food_used_rows(food).where(F.col("Year").isin(list(years)))
    coded = with_currency_code(used.select("iso3", "country", "Year", "local_currency", "local_price"), symbols, overrides, "country")
    priced = lookup_rate(coded, rates_from_snapshot(fx), "code", "rate").where(F.col("rate") != 0)
    means = priced.groupBy("iso3", "Year").agg(F.avg(divide_by_rate("local_price", "rate")).alias("value"))
    amounts = cleaning.debt_amounts(debt, years)
    measured = cleaning.health_long(health, years).where("Amount is not null")
    return (
        _fact(amounts, "debt", "country_code", "series_code", "counterpart_area_code", "Amount")
        .unionByName(_fact(measured, "health", "Country Code", "Series Code[Health & Nutrition]", None, "Amount"))
        .distinct()
        .unionByName(_fact(means, "food", "iso3", None, None, "value"))
    )


def health_series_filled(
    health: DataFrame, years: Sequence[int] = HEALTH_YEARS, excluded_series: str = cleaning.STUNTING_SERIES
) -> DataFrame:
    """Each health series with a row for every year from its first to its last
    known value. Missing years in between lie on the straight line between their
    neighbours and are marked ``filled``; nothing is guessed beyond the ends.

    '..', zeros, nulls and text that is no number are missing. Each stretch between
    two known years is a row of its own until its years are written out, so the
    work stays within the row it came from.
    """
    rows = health.where((F.col("series_name") != excluded_series)).dropna(subset=list(cleaning.HEALTH_IDS)).distinct()
    cells = F.array(*[F.struct(F.lit(y).cast("long").alias("year"), cast_or_null(cleaning.year_column(y)).alias("value")) for y in years])
    known = rows.select(*cleaning.HEALTH_IDS, F.filter(cells, lambda c: c["value"] != 0).alias("known"))
    stretches = known.select(*cleaning.HEALTH_IDS, "known", F.posexplode("known").alias("place", "start"))
    stretches = stretches.select(*cleaning.HEALTH_IDS, "start", F.get("known", F.col("place") + 1).alias("next"))
    last = F.coalesce(F.col("next.year") - 1, F.col("start.year"))
    written = stretches.select("*", F.explode(F.sequence("start.year", last)).alias("Year"))
    filled = F.col("Year") > F.col("start.year")
    slope = (F.col("next.value") - F.col("start.value")) / (F.col("next.year") - F.col("start.year"))
    line = F.col("start.value") + slope * (F.col("Year") - F.col("start.year"))
    return written.select(
        *cleaning.HEALTH_IDS, "Year", F.when(filled, line).otherwise(F.col("start.value")).alias("Amount"), filled.alias("filled")
    )


def country_peers(facts: DataFrame, peers: int = 5, min_shared: int = 3) -> DataFrame:
    """For each country the ``peers`` countries nearest to it.

    A country's position in an indicator is the share of the others with a lower
    value, so units do not matter. Two countries are as far apart as their
    positions are on average over the indicators that both have, of which there
    must be ``min_shared``. Pairs meet per indicator, which a country enters once;
    their number is bounded by that of countries, not by the facts.
    """
    indicator = ["source", "series_code", "area_code"]
    newest = facts.groupBy("country_code", *indicator, "Year").agg(F.avg("value").alias("value"))
    values = newest.groupBy("country_code", *indicator).agg(F.max_by("value", "Year").alias("value"))
    # Nulls are equal here, which they are not in a join.
    values = values.select("country_code", F.xxhash64(*indicator).alias("hash"), F.to_json(F.struct(*indicator)).alias("indicator"), "value")
    everyone = Window.partitionBy("hash", "indicator")
    by_value = everyone.orderBy("value")
    lower = F.rank().over(by_value) - 1
    equal = F.count(F.lit(1)).over(everyone.orderBy("value").rangeBetween(0, 0)) - 1
    others = F.count(F.lit(1)).over(everyone) - 1
    placed = values.select(
        "country_code", "hash", "indicator", F.try_divide(lower + equal / 2, others).alias("position")
    ).where("position is not null")
    other = placed.select(F.col("country_code").alias("peer_code"), "hash", "indicator", F.col("position").alias("peer_position"))
    pairs = placed.join(other, ["hash", "indicator"]).where("country_code <> peer_code").groupBy("country_code", "peer_code")
    near = pairs.agg(
        F.count(F.lit(1)).alias("shared"), F.round(F.avg(F.abs(F.col("position") - F.col("peer_position"))), 9).alias("distance")
    ).where(F.col("shared") >= min_shared)
    order = Window.partitionBy("country_code").orderBy("distance", F.desc("shared"), "peer_code")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= peers)
    return ranked.select("country_code", "rank", "peer_code", "shared", "distance")
