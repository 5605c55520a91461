"""The three cleaning pipelines and their quarantines.

* ``debt_long``: the external-debt export, wide by year, to one row per
  country, counterpart area, series and year.
* ``health_long``: the health and nutrition export, wide by year (all cells
  text), to one numeric row per series, country and year.
* ``food_yearly``: dated price observations to one row per country and year,
  carrying the first observation of the year and the year's mean price.

Each pipeline takes a ``mode``:

* ``intended`` (default): the cleaning as designed. Zeros and '..' markers
  remove single years, the yearly mean rounds ties to even.
* ``pandas``: compatibility with the legacy single-machine (pandas) job,
  quirks included: health zeros survive in year columns that hold any text.
* ``spark``: compatibility with the legacy Spark job: zeros are kept, the
  mean rounds ties away from zero, and the measure columns keep its names.

The quarantine jobs list exactly the rows a pipeline drops as a whole, with
the reason, and write them to a side table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from indicata.functions.columns import cast_or_null, is_decimal_text, round_half_even, round_half_up
from indicata.operators.clean import q
from indicata.operators.reshape import EXACT_SUM_TYPE, exact_mean, first_row_per_key

MODES = ("intended", "pandas", "spark")

YEARS = (2020, 2021, 2022)

DEBT_IDS = (
    "country_name",
    "country_code",
    "counterpart_area_name",
    "counterpart_area_code",
    "series_name",
    "series_code",
)
HEALTH_IDS = ("series_name", "series_code", "country_name", "country_code")

# The child-stunting series is excluded from the health panel by exact name.
STUNTING_SERIES = "Prevalence of stunting, height for age (% of children under 5)"

# Observations whose Date text contains one of these are left out of the
# yearly reduction (a text denylist, so '20:23' inside a time also matches).
EXCLUDED_DATE_TOKENS = ("2023", "2024")

FOOD_CONTENT = (
    "country",
    "iso3",
    "label",
    "baseline_local",
    "local_price",
    "variation_local",
    "local_currency",
    "local_range",
)

SENTINEL = ".."

DEBT_NAMES = {
    "country_name": "Country Name",
    "country_code": "Debt Country Code",
    "counterpart_area_name": "Counterpart-Area Name",
    "counterpart_area_code": "Counterpart-Area Code",
    "series_name": "Series Name[External Debt]",
    "series_code": "Series Code[External Debt]",
}
HEALTH_NAMES = {
    "series_name": "Series Name[Health & Nutrition]",
    "series_code": "Series Code[Health & Nutrition]",
    "country_name": "Country Name",
    "country_code": "Country Code",
}

FOOD_YEARLY_COLUMNS = (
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
)


# What the three pipelines return in the intended mode, for reading it back from
# files.
DEBT_LONG = T.StructType(
    [T.StructField(DEBT_NAMES[c], T.StringType()) for c in DEBT_IDS if c != "country_code"]
    + [T.StructField("Year", T.LongType()), T.StructField("Amount", T.DoubleType())]
)
HEALTH_LONG = T.StructType(
    [T.StructField(HEALTH_NAMES[c], T.StringType()) for c in HEALTH_IDS]
    + [T.StructField("Year", T.LongType()), T.StructField("Amount", T.DoubleType())]
)
_PRICES = ("baseline_local", "local_price", "variation_local", "local_price_mean")
FOOD_YEARLY = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "Year" else T.DoubleType() if c in _PRICES else T.StringType())
        for c in FOOD_YEARLY_COLUMNS
    ]
)


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")


def year_column(year: int) -> str:
    return f"yr{year}"


def _any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | q(c).isNull()
    return cond


def _null_count(columns: Sequence[str]) -> Column:
    total = F.lit(0)
    for c in columns:
        total = total + q(c).isNull().cast("int")
    return total


def _unpivot_years(df: DataFrame, ids: Sequence[str], years: Sequence[int], value_name: str) -> DataFrame:
    """One row per id tuple and year; Year is the bigint year."""
    args = [F.lit(len(years))]
    for y in years:
        args += [F.lit(int(y)).cast("bigint"), q(year_column(y))]
    return df.select(*[q(c) for c in ids], F.stack(*args).alias("Year", value_name))


# ---------------------------------------------------------------- debt


def debt_complete(debt_raw: DataFrame, years: Sequence[int] = YEARS) -> Column:
    return ~_any_null(list(DEBT_IDS) + [year_column(y) for y in years])


def debt_amounts(debt_raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """The amounts that debt_long keeps, under the export's own id columns."""
    kept = debt_raw.filter(debt_complete(debt_raw, years))
    return _unpivot_years(kept, DEBT_IDS, years, "Amount").filter(F.col("Amount") != 0)


def debt_long(debt_raw: DataFrame, years: Sequence[int] = YEARS, mode: str = "intended") -> DataFrame:
    """Keep the ids and the chosen years, drop rows with any empty field,
    unpivot to (Year, Amount) and drop zero amounts.

    Output (intended, pandas): Country Name, Counterpart-Area Name,
    Counterpart-Area Code, Series Name[External Debt], Series Code[External
    Debt], Year (bigint), Amount (double). No shuffle: every step is narrow.
    """
    _check_mode(mode)
    if mode == "spark":
        long = _unpivot_years(debt_raw.filter(debt_complete(debt_raw, years)), DEBT_IDS, years, "Amount")
        # The legacy Spark job kept zeros and the debt country code, named
        # the measure 'Ammount' and kept Year as text.
        return long.select(
            *[q(c).alias(DEBT_NAMES[c]) for c in DEBT_IDS],
            F.col("Year").cast("string").alias("Year"),
            F.col("Amount").alias("Ammount"),
        )
    return debt_amounts(debt_raw, years).select(
        *[q(c).alias(DEBT_NAMES[c]) for c in DEBT_IDS if c != "country_code"],
        "Year",
        "Amount",
    )


def debt_quarantine(debt_raw: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Rows debt_long drops whole (an empty id or year field), with the
    number of those fields that are empty."""
    needed = list(DEBT_IDS) + [year_column(y) for y in years]
    return debt_raw.filter(_any_null(needed)).select(
        *[q(c) for c in DEBT_IDS], _null_count(needed).cast("int").alias("null_fields")
    )


# ---------------------------------------------------------------- health


def health_reject_reason(years: Sequence[int] = YEARS, excluded_series: str = STUNTING_SERIES) -> Column:
    needed = list(HEALTH_IDS) + [year_column(y) for y in years]
    return F.when(F.col("series_name") == F.lit(excluded_series), F.lit("excluded_series")).when(
        _any_null(needed), F.lit("incomplete")
    )


def _numeric_year_columns(health_raw: DataFrame, years: Sequence[int]) -> set[int]:
    """Years whose column holds only numbers (or nulls) over the whole table,
    as type inference on the delivered file would see them. One aggregation
    pass; the result is one boolean per year."""
    flags = [
        F.min(F.when(q(year_column(y)).isNull() | is_decimal_text(year_column(y)), 1).otherwise(0)).alias(str(y))
        for y in years
    ]
    row = health_raw.agg(*flags).first()
    return {int(y) for y in years if row[str(y)] in (1, None)}


def health_long(
    health_raw: DataFrame,
    years: Sequence[int] = YEARS,
    excluded_series: str = STUNTING_SERIES,
    mode: str = "intended",
) -> DataFrame:
    """Drop the excluded series and rows with any empty needed field, unpivot
    the chosen years and parse the measure.

    intended: a '..' cell or a zero removes that year only; other text that
    is not a number becomes a null Amount and its row stays.
    Output: Series Name[Health & Nutrition], Series Code[Health & Nutrition],
    Country Name, Country Code, Year (bigint), Amount (double).
    """
    _check_mode(mode)
    kept = health_raw.filter(health_reject_reason(years, excluded_series).isNull())
    kept = kept.select(*[q(c) for c in HEALTH_IDS], *[q(year_column(y)) for y in years])
    long = _unpivot_years(kept, HEALTH_IDS, years, "_text")
    ids = [q(c).alias(HEALTH_NAMES[c]) for c in HEALTH_IDS]
    if mode == "spark":
        # The legacy Spark job's zero filter tested a literal, so nothing
        # was removed; the text is kept as read.
        return long.select(*ids, F.col("Year").cast("string").alias("Year"), F.col("_text").alias("Value"))
    if mode == "pandas":
        # Zeros were only recognised in columns read as numbers; '..' rows
        # are removed later, after the join.
        numeric = _numeric_year_columns(health_raw, years)
        is_zero = F.col("Year").isin(list(numeric)) & F.coalesce(cast_or_null("_text") == 0, F.lit(False))
        return long.filter(~is_zero).select(*ids, "Year", F.col("_text").alias("Amount"))
    long = long.filter(F.col("_text") != F.lit(SENTINEL))
    long = long.withColumn("Amount", cast_or_null("_text")).filter(~F.col("Amount").eqNullSafe(0))
    return long.select(*ids, "Year", "Amount")


def health_quarantine(
    health_raw: DataFrame, years: Sequence[int] = YEARS, excluded_series: str = STUNTING_SERIES
) -> DataFrame:
    """Rows health_long drops whole, with the reason."""
    reason = health_reject_reason(years, excluded_series)
    return health_raw.select(*[q(c) for c in HEALTH_IDS], reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


# ---------------------------------------------------------------- food


def food_reject_reason(excluded_tokens: Sequence[str] = EXCLUDED_DATE_TOKENS) -> Column:
    """The first reason the yearly reduction discards an observation, or
    null for a row it uses."""
    date = F.col("Date")
    excluded = F.lit(False)
    for token in excluded_tokens:
        excluded = excluded | date.contains(token)
    return (
        F.when(date.isNull(), F.lit("date_missing"))
        .when(excluded, F.lit("date_excluded"))
        .when(~F.substring(date, 1, 4).rlike(r"^[0-9]{4}\z"), F.lit("year_unreadable"))
        .when(_any_null(FOOD_CONTENT), F.lit("incomplete"))
    )


def food_used_rows(food_raw: DataFrame, excluded_tokens: Sequence[str] = EXCLUDED_DATE_TOKENS) -> DataFrame:
    """Observations the yearly reduction uses, with their bigint Year."""
    used = food_raw.filter(food_reject_reason(excluded_tokens).isNull())
    return used.withColumn("Year", F.substring("Date", 1, 4).cast("bigint"))


def food_yearly(
    food_raw: DataFrame,
    excluded_tokens: Sequence[str] = EXCLUDED_DATE_TOKENS,
    order_by: str = "row_id",
    mode: str = "intended",
    by: Sequence[str] = ("country",),
) -> DataFrame:
    """One row per country and year: the first observation of the year (by
    ``order_by``, the delivery position) with the mean price of all the
    year's observations rounded to cents. With ``by=("country", "label")`` there
    is one row per product as well, so that no mean mixes products.

    The mean comes from an exact decimal sum, so it does not depend on how
    partitions combine. One hash aggregation (map-side partial step) finds
    the first row id and the sums; the chosen rows are then fetched by id.
    """
    _check_mode(mode)
    used = food_used_rows(food_raw, excluded_tokens).select(order_by, "Year", *FOOD_CONTENT)
    stats = {"_mean": exact_mean("local_price")}
    firsts = first_row_per_key(used, [*by, "Year"], order_by, stats)
    rounded = round_half_up(F.col("_mean"), 2) if mode == "spark" else round_half_even(F.col("_mean"), 2)
    out = firsts.withColumn("local_price_mean", rounded).withColumnRenamed("country", "Country Name")
    if mode == "spark":
        cols = ["Country Name", "Year"] + [c for c in FOOD_YEARLY_COLUMNS if c not in ("Country Name", "Year")]
        return out.select(*[q(c) for c in cols])
    return out.select(*[q(c) for c in FOOD_YEARLY_COLUMNS])


def food_revision_effect(food_raw: DataFrame, excluded_tokens: Sequence[str] = EXCLUDED_DATE_TOKENS) -> DataFrame:
    """Per country and year, the rows the yearly reduction uses and their mean
    price, beside the same over current rows: of several deliveries for a country,
    label and date only the last. Repeats collapse before anything is grouped by
    country, and sums are exact, so equal rows give equal means."""
    price = F.col("local_price").cast(EXACT_SUM_TYPE)
    versions = food_used_rows(food_raw, excluded_tokens).groupBy("country", "Year", "label", "Date")
    observations = versions.agg(
        F.count(F.lit(1)).alias("n"), F.sum(price).alias("total"), F.max_by(price, F.struct("loaded_at", "row_id")).alias("current")
    )
    return observations.groupBy("country", "Year").agg(
        F.sum("n").alias("rows_used"),
        F.count(F.lit(1)).alias("rows_current"),
        (F.sum("total").cast("double") / F.sum("n")).alias("mean_used"),
        (F.sum("current").cast("double") / F.count(F.lit(1))).alias("mean_current"),
    )


def food_quarantine(food_raw: DataFrame, excluded_tokens: Sequence[str] = EXCLUDED_DATE_TOKENS) -> DataFrame:
    """Observations the yearly reduction discards, with all their columns and
    the first reason that applies."""
    return food_raw.withColumn("reason", food_reject_reason(excluded_tokens)).filter(F.col("reason").isNotNull())
