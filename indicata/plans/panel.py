"""The country-year panel, its US-dollar conversion and the reports on it.

``panel_local`` joins the three staged tables on (Year, Country Name): food
first (one row per key, so it only narrows), then health, then debt. The
grain is food row x health rows x debt rows per key, so sums over the panel
count a value many times; the reports deduplicate before they look.

``panel_usd`` labels each measure by its source, converts the three price
columns with the latest saved rates and keeps 18 columns. The conversion is
applied to the food rows before the fan-out join, so each rate lookup runs
once per country-year rather than once per panel row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import cast_or_null, divide_by_rate
from indicata.operators.clean import drop_sentinel_rows, q, rename_ignore_case
from indicata.operators.lookup import bounded_broadcast, lookup_rate
from indicata.operators.profile import first_rows
from indicata.operators.reshape import fan_out_join
from indicata.plans.currency import convert_currency, rates_from_snapshot, with_currency_code

KEYS = ["Year", "Country Name"]

PRICE_COLUMNS = ("local_price", "baseline_local", "local_price_mean")

PANEL_USD_COLUMNS = (
    "Country Name",
    "iso3",
    "label",
    "baseline_local",
    "local_price",
    "variation_local",
    "local_currency",
    "local_range",
    "Year",
    "local_price_mean",
    "Series Name[Health & Nutrition]",
    "Series Code[Health & Nutrition]",
    "Value[HEALTH]",
    "Counterpart-Area Name",
    "Counterpart-Area Code",
    "Series Name[External Debt]",
    "Series Code[External Debt]",
    "Value[DEBT]",
)


# The same columns under names that need no quoting.
PLAIN_NAMES = (
    "country_name",
    "iso3",
    "label",
    "baseline_local",
    "local_price",
    "variation_local",
    "local_currency",
    "local_range",
    "Year",
    "local_price_mean",
    "health_series_name",
    "health_series_code",
    "health_value",
    "counterpart_area_name",
    "counterpart_area_code",
    "debt_series_name",
    "debt_series_code",
    "debt_value",
)


def _fan_out_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Inner join on the panel keys: the right side is broadcast when its
    size check passes, else the join is salted (see
    :func:`indicata.operators.reshape.fan_out_join`), so a hot country-year
    is never expanded in a single reducer."""
    return fan_out_join(left, right, KEYS, "inner")


def panel_local(food_yearly: DataFrame, health_long: DataFrame, debt_long: DataFrame, mode: str = "intended") -> DataFrame:
    """Food x health x debt on (Year, Country Name).

    intended: measures labelled by source, Value[HEALTH] and Value[DEBT].
    pandas: the legacy labels, which are swapped (the health measure is
    called Value[DEBT]). spark: the legacy Spark join on (Year, Country),
    measures keeping their staged names.
    """
    if mode == "spark":
        tables = [rename_ignore_case(df, "country name", "Country") for df in (food_yearly, health_long, debt_long)]
        keys = ["Year", "Country"]
        food_health = fan_out_join(tables[1], tables[0], keys, "inner")
        joined = fan_out_join(tables[2], food_health, keys, "inner")
        cols = keys + [c for t in tables for c in t.columns if c not in keys]
        return joined.select(*[q(c) for c in cols])
    health_label, debt_label = ("Value[DEBT]", "Value[HEALTH]") if mode == "pandas" else ("Value[HEALTH]", "Value[DEBT]")
    health = health_long.withColumnRenamed("Amount", health_label)
    debt = debt_long.withColumnRenamed("Amount", debt_label)
    food_health = _fan_out_join(health, food_yearly)
    panel = _fan_out_join(debt, food_health)
    food_cols = [c for c in food_yearly.columns if c not in KEYS]
    health_cols = [c for c in health.columns if c not in KEYS]
    debt_cols = [c for c in debt.columns if c not in KEYS]
    return panel.select(*[q(c) for c in KEYS + food_cols + health_cols + debt_cols])


def food_yearly_usd(
    food_yearly: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame
) -> DataFrame:
    """food_yearly with the symbol resolved to a code (the override applied)
    and the three price columns divided once by the latest saved rate.
    ``local_currency`` now holds the code; ``mean_usd`` repeats the converted
    mean under an explicit name."""
    coded = with_currency_code(food_yearly, symbols, overrides, "Country Name")
    converted = convert_currency(coded, rates_from_snapshot(fx), PRICE_COLUMNS, "code")
    cols = [c for c in food_yearly.columns]
    return converted.withColumn("local_currency", F.col("code")).select(
        *[q(c) for c in cols], F.col("local_price_mean").alias("mean_usd")
    )


def panel_usd(
    food_yearly: DataFrame,
    health_long: DataFrame,
    debt_long: DataFrame,
    symbols: DataFrame,
    overrides: DataFrame,
    fx: DataFrame,
    mode: str = "intended",
) -> DataFrame:
    """The converted panel in its 18-column layout.

    intended: each price column divided once by its rate, measures labelled
    by source. pandas: the legacy job's result: labels swapped, rows with
    a '..' cell dropped after the join, and baseline and mean both computed
    from the already converted price (price / rate / rate).
    """
    if mode == "spark":
        raise ValueError("the legacy Spark job stops at the local-currency panel; use panel_local")
    if mode == "pandas":
        panel = drop_sentinel_rows(panel_local(food_yearly, health_long, debt_long, mode).drop("Country Code"))
        panel = panel.withColumn("Value[DEBT]", cast_or_null("Value[DEBT]"))
        coded = with_currency_code(panel, symbols, overrides, "Country Name")
        rated = lookup_rate(coded, rates_from_snapshot(fx), "code", "_rate")
        price = divide_by_rate(F.col("local_price"), F.col("_rate"))
        rated = rated.withColumn("local_price", price).withColumns(
            {
                "baseline_local": divide_by_rate(F.col("local_price"), F.col("_rate")),
                "local_price_mean": divide_by_rate(F.col("local_price"), F.col("_rate")),
                "local_currency": F.col("code"),
            }
        )
        return rated.select(*[q(c) for c in PANEL_USD_COLUMNS])
    panel = panel_local(*panel_sides(food_yearly, health_long, debt_long, symbols, overrides, fx))
    return panel.select(*[q(c) for c in PANEL_USD_COLUMNS])


def panel_sides(
    food_yearly: DataFrame, health_long: DataFrame, debt_long: DataFrame, symbols: DataFrame, overrides: DataFrame, fx: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The converted food rows, health rows and debt rows whose join on country
    and year is the panel. What a report asks of the panel often follows from them
    without the join, which repeats each row for every one of the others."""
    # A '..' in any text column of the panel drops the row; the health code is
    # not among them, and currencies are compared as the symbols delivered.
    food_usd = food_yearly_usd(drop_sentinel_rows(food_yearly), symbols, overrides, fx).drop("mean_usd")
    return food_usd, drop_sentinel_rows(health_long.drop("Country Code")), drop_sentinel_rows(debt_long)


def _keys(side: DataFrame, count: str | None = None) -> DataFrame:
    """The country-years of a side, with its number of rows in each as ``count``."""
    keys = side.select(*[q(k) for k in KEYS])
    return keys.groupBy(*[q(k) for k in KEYS]).agg(F.count(F.lit(1)).alias(count)) if count else keys.distinct()


def in_panel(side: DataFrame, *others: DataFrame) -> DataFrame:
    """The rows of one side that appear in the panel at least once."""
    for other in others:
        side = side.join(_keys(other), KEYS, "left_semi")
    return side


def food_report(food: DataFrame, health: DataFrame, debt: DataFrame, n: int = 5) -> DataFrame:
    """Distinct (country, label, price, year), first ``n`` by country and
    year, with label and price breaking ties."""
    rows = in_panel(food, health, debt).select(q("Country Name"), "label", "local_price", "Year")
    return first_rows(rows.distinct(), ["Country Name", "Year", "label", "local_price"], n)


def debt_report(food: DataFrame, health: DataFrame, debt: DataFrame, n: int = 100) -> DataFrame:
    """Distinct (country, debt series, debt value, year), first ``n`` by
    country and year, with series and value breaking ties."""
    amounts = debt.withColumnRenamed("Amount", "Value[DEBT]")
    rows = in_panel(amounts, food, health).select(
        q("Country Name"), q("Series Name[External Debt]"), q("Value[DEBT]"), "Year"
    )
    return first_rows(rows.distinct(), ["Country Name", "Year", "Series Name[External Debt]", "Value[DEBT]"], n)


def panel_currency_audit(food: DataFrame, health: DataFrame, debt: DataFrame) -> DataFrame:
    """Currency codes in the converted panel, null included, with row counts: a
    food row appears once for each pair of a health and a debt row of its key."""
    counted = food.join(_keys(health, "_health"), KEYS).join(_keys(debt, "_debt"), KEYS)
    return counted.groupBy("local_currency").agg(F.sum(F.col("_health") * F.col("_debt")).alias("rows"))


def panel_profile(food: DataFrame, health: DataFrame, debt: DataFrame) -> DataFrame:
    """(position, column_name, data_type, non_null, rows) for each column of the
    panel. Every side is reduced to counts per country and year, whose products are
    the panel's; a column's non-null count is that of its own side times the rows
    of the others."""
    sides = (
        food.select(*map(q, PANEL_USD_COLUMNS[:10])),
        health.withColumnRenamed("Amount", "Value[HEALTH]"),
        debt.withColumnRenamed("Amount", "Value[DEBT]"),
    )
    joined, weight, types = None, {}, {}
    for k, side in enumerate(sides):
        columns = [c for c in side.columns if c in PANEL_USD_COLUMNS and (k == 0 or c not in KEYS)]
        types |= {f.name: f.dataType.simpleString() for f in side.schema.fields}
        filled = [F.count(q(c)).alias(f"_n{PANEL_USD_COLUMNS.index(c)}") for c in columns]
        counts = side.groupBy(*[q(key) for key in KEYS]).agg(F.count(F.lit(1)).alias(f"_rows{k}"), *filled)
        joined = counts if joined is None else joined.join(counts, KEYS)
        others = [F.col(f"_rows{i}") for i in range(len(sides)) if i != k]
        weight |= {c: others[0] * others[1] for c in columns}
    rows = F.col("_rows0") * F.col("_rows1") * F.col("_rows2")
    profile = [
        F.struct(
            F.lit(i).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.coalesce(F.sum(F.col(f"_n{i}") * weight[c]), F.lit(0)).alias("non_null"),
            F.coalesce(F.sum(rows), F.lit(0)).alias("rows"),
        )
        for i, c in enumerate(PANEL_USD_COLUMNS)
    ]
    return joined.agg(F.array(*profile).alias("columns")).select(F.inline("columns"))


# Panel IDs are UUIDs named within this one (version 5 of RFC 9562).
ID_NAMESPACE = "6f1d0c5e-3a52-4e0b-9f55-2f6f1d7c8b10"
ID_COLUMNS = ("Country Name", "Year", "Series Code[Health & Nutrition]", "Counterpart-Area Code", "Series Code[External Debt]")


def name_uuid(name: Column, namespace: str = ID_NAMESPACE) -> Column:
    """The name-based UUID of a text, the same wherever and whenever it is made."""
    digest = F.sha1(F.concat(F.unhex(F.lit(namespace.replace("-", ""))), F.encode(name, "utf-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.concat(F.lit("5"), F.substring(digest, 14, 3)),
        F.concat(variant, F.substring(digest, 18, 3)),
        F.substring(digest, 21, 12),
    )


def _numbered(side: DataFrame, key: list[str], number: str, total: str) -> DataFrame:
    """The rows of a side numbered from 0 within ``key``, with the key's total.

    Equal rows are counted before they are numbered, so that a row delivered very
    many times makes no large group."""
    columns = [q(c) for c in side.columns]
    counted = side.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    group = Window.partitionBy(*[q(c) for c in key])
    up_to = F.sum("_copies").over(group.orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0))
    placed = counted.select(*columns, up_to.alias("_end"), "_copies", F.sum("_copies").over(group).alias(total))
    return placed.select(*columns, F.explode(F.sequence(F.col("_end") - F.col("_copies"), F.col("_end") - 1)).alias(number), total)


def panel_with_ids(food: DataFrame, health: DataFrame, debt: DataFrame) -> DataFrame:
    """The panel with a lasting ``ID`` in front, under plain column names.

    An ID names the country, year, indicator, area and debt series of a row and
    the row's number among those that share all five, so new rates or revised
    values change none. The numbers come from the two sides: h-th health row and
    d-th of D debt rows make number h x D + d, and the joined table is never
    sorted.
    """
    health = _numbered(health, ["Country Name", "Year", ID_COLUMNS[2]], "_h", "_health")
    debt = _numbered(debt, ["Country Name", "Year", *ID_COLUMNS[3:]], "_d", "_debt")
    joined = panel_local(food, health, debt)
    number = F.col("_h") * F.col("_debt") + F.col("_d")
    # JSON keeps the five values apart whatever characters they hold.
    name = F.to_json(F.array(*[q(c).cast("string") for c in ID_COLUMNS], number.cast("string")))
    columns = [q(c).alias(plain) for c, plain in zip(PANEL_USD_COLUMNS, PLAIN_NAMES)]
    return joined.select(name_uuid(name).alias("ID"), *columns).withColumn("Year", F.col("Year").cast("int"))


def price_health_correlation(food_usd: DataFrame, health_long: DataFrame, min_countries: int = 3) -> DataFrame:
    """Pearson correlation across countries of the yearly US-dollar mean price
    and each health series, per series and year.

    Repeated health rows are averaged per (series, year, country) first, so
    a repeat counts once. The correlation is null below ``min_countries`` or
    when either side does not vary.
    """
    food = food_usd.filter(F.col("mean_usd").isNotNull()).select(q("Country Name"), "Year", "mean_usd")
    health = (
        health_long.filter(F.col("Amount").isNotNull())
        .groupBy(q("Series Code[Health & Nutrition]").alias("series_code"), "Year", q("Country Name"))
        .agg(F.avg("Amount").alias("health"))
    )
    pairs = health.join(bounded_broadcast(food, materialize=True), KEYS, "inner")
    stats = pairs.groupBy("series_code", "Year").agg(
        F.count(F.lit(1)).alias("countries"),
        F.var_pop("mean_usd").alias("_vx"),
        F.var_pop("health").alias("_vy"),
        F.corr("mean_usd", "health").alias("_r"),
    )
    ok = (F.col("countries") >= min_countries) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("series_code", "Year", "countries", F.when(ok, F.col("_r")).alias("correlation"))


def panel_coverage(food_yearly: DataFrame, health_long: DataFrame, debt_long: DataFrame) -> DataFrame:
    """Per country-year found in any of the three staged tables: how many
    food, health and debt rows it has and how many panel rows they make.

    Explains the panel's gaps: a country-year missing from one source (or
    spelled differently in it) contributes no panel rows. The three inputs
    are first reduced to counts per key, so the outer joins are between
    small tables.
    """

    def counts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*[q(k) for k in KEYS]).agg(F.count(F.lit(1)).alias(name))

    joined = counts(food_yearly, "food_rows").join(counts(health_long, "health_rows"), KEYS, "full_outer").join(
        counts(debt_long, "debt_rows"), KEYS, "full_outer"
    )
    filled = joined.fillna(0, subset=["food_rows", "health_rows", "debt_rows"])
    panel_rows = F.col("food_rows") * F.col("health_rows") * F.col("debt_rows")
    return filled.select(
        q("Country Name"),
        "Year",
        "food_rows",
        "health_rows",
        "debt_rows",
        panel_rows.alias("panel_rows"),
        (panel_rows > 0).alias("in_panel"),
    )
