"""Monthly food prices per product, and what is computed from them: a price
index that compares products only with themselves, its unusual rises, and a
forecast.

Months are counted as whole numbers (twelve times the year plus the month), so
that neighbours differ by one. A product is a (iso3, label) pair; its series has
one row per month at most, which keeps every window here short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])"
PRODUCT = ["iso3", "label"]


def month_number(month: Column) -> Column:
    """Months since year 0 from a text that starts with YYYY-MM."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int") - 1


def month_text(number: Column) -> Column:
    year = F.lpad(F.floor(number / 12).cast("string"), 4, "0")
    return F.concat(year, F.lit("-"), F.lpad((number % 12 + 1).cast("string"), 2, "0"))


def latest_delivery(value: str) -> Column:
    """An aggregate: ``value`` of the row that landed last."""
    return F.max_by(value, F.struct("loaded_at", "row_id"))


def monthly_prices(food: DataFrame) -> DataFrame:
    """(iso3, label, at, price): the mean price of each product and month, from
    positive prices with a readable month. Of several deliveries for the same
    date only the last one counts."""
    rows = food.where(
        F.col("iso3").isNotNull() & F.col("label").isNotNull() & (F.col("local_price") > 0) & F.col("Date").rlike(MONTH_TEXT)
    )
    current = rows.groupBy(*PRODUCT, "Date").agg(latest_delivery("local_price").alias("price"))
    return current.groupBy(*PRODUCT, month_number(F.col("Date")).alias("at")).agg(F.avg("price").alias("price"))


def food_price_index(food: DataFrame) -> DataFrame:
    """One row per country and calendar month from its first to its last:
    ``labels``, the products with prices in it, and ``price_index``, 100 in the
    first month.

    From month to month the index moves by the geometric mean of the price ratios
    of all products known before; one without a new price keeps its last and
    counts as unchanged. Only months with prices are ever stored: an unchanged
    price adds nothing to the mean's sum, just to its number of products.
    """
    series = Window.partitionBy(*PRODUCT).orderBy("at")
    before = F.lag("price").over(series)
    moves = monthly_prices(food).select("iso3", "at", before.isNull().alias("is_new"), F.ln(F.col("price") / before).alias("move"))
    months = moves.groupBy("iso3", "at").agg(
        F.count(F.lit(1)).alias("labels"), F.count_if("is_new").alias("new"), F.coalesce(F.sum("move"), F.lit(0.0)).alias("move")
    )
    calendar = months.groupBy("iso3").agg(F.explode(F.sequence(F.min("at"), F.max("at"))).alias("at"))
    filled = calendar.join(months, ["iso3", "at"], "left").fillna(0, ["labels", "new", "move"])
    country = Window.partitionBy("iso3").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    known_before = F.sum("new").over(country) - F.col("new")
    steps = filled.withColumn("step", F.coalesce(F.try_divide("move", known_before), F.lit(0.0)))
    return steps.select(
        "iso3", month_text(F.col("at")).alias("month"), "labels", (100 * F.exp(F.sum("step").over(country))).alias("price_index")
    )


def food_price_anomalies(index: DataFrame, span: int = 3, min_years: int = 3) -> DataFrame:
    """How unusual each month's rise over ``span`` months is for its time of year.

    ``growth`` is held against the same country's growth in the same calendar
    month of all earlier years, of which there must be ``min_years``. ``score`` is
    the distance from their mean in standard deviations, null if they agree.
    """
    at = month_number(F.col("month"))
    by_month = Window.partitionBy("iso3").orderBy("at")
    growth = index.select("iso3", "month", at.alias("at"), "price_index").withColumn(
        "growth", F.col("price_index") / F.lag("price_index", span).over(by_month)
    )
    earlier = (
        Window.partitionBy("iso3", F.col("at") % 12).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow - 1)
    )
    compared = growth.where("growth is not null").select(
        "iso3",
        "month",
        "growth",
        F.count("growth").over(earlier).alias("years"),
        F.avg("growth").over(earlier).alias("usual_growth"),
        F.stddev_samp("growth").over(earlier).alias("spread"),
    )
    score = F.when(F.col("spread") >= 1e-9, (F.col("growth") - F.col("usual_growth")) / F.col("spread"))
    return compared.where(F.col("years") >= min_years).select("iso3", "month", "growth", "years", "usual_growth", score.alias("score"))


def food_price_forecast(
    food: DataFrame, last_month: str = "2024-12", horizon: int = 12, min_months: int = 12
) -> DataFrame:
    """The price of every product in each of the ``horizon`` months after
    ``last_month``, and the price that came, null if none did.

    Prices are taken to grow at a steady rate. Single products have too few and
    too noisy months to tell theirs, so all products of a country share one rate,
    the slope common to their log prices; each keeps its own level, the mean of
    its log prices. Products with fewer than ``min_months`` months are left out.
    """
    last = int(last_month[:4]) * 12 + int(last_month[5:]) - 1
    monthly = monthly_prices(food)
    known = monthly.where(F.col("at") <= last).select(*PRODUCT, (F.col("at") - last).alias("x"), F.ln("price").alias("y"))
    levels = known.groupBy(*PRODUCT).agg(
        F.count(F.lit(1)).alias("months"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    levels = levels.where(F.col("months") >= min_months)
    rates = levels.groupBy("iso3").agg((F.sum("sxy") / F.sum("sxx")).alias("rate"))
    ahead = levels.join(rates, "iso3").select(
        *PRODUCT, "mean_x", "mean_y", "rate", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("x")
    )
    forecast = ahead.select(
        *PRODUCT,
        (F.col("x") + last).alias("at"),
        F.exp(F.col("mean_y") + F.col("rate") * (F.col("x") - F.col("mean_x"))).alias("forecast_price"),
    )
    came = monthly.where(F.col("at").between(last + 1, last + horizon)).withColumnRenamed("price", "actual_price")
    return forecast.join(came, [*PRODUCT, "at"], "left").select(
        *PRODUCT, month_text(F.col("at")).alias("month"), "forecast_price", "actual_price"
    )


# What a label says after the market: an amount of kg, g or L, perhaps in bags,
# perhaps with a note in brackets.
UNIT_TEXT = r"(?s)^(?:([0-9]+) )?(kg|g|L)(?: bag)?(?: \(.*)?\z"


def with_unit_price(priced: DataFrame) -> DataFrame:
    """Add commodity, market_type, measure ('kg' or 'L') and price_usd per measure
    to rows with ``label`` and ``local_price_usd``. Labels read 'COMMODITY - TYPE -
    MARKET, UNIT'; rows whose label names no weight or volume go."""
    parts = F.split("label", " - ", 3)
    unit = F.get(F.split(F.get(parts, F.lit(2)), ", ", 2), F.lit(1))
    said = priced.select("*", parts.alias("_parts"), unit.alias("_unit")).where(F.col("_unit").rlike(UNIT_TEXT))
    number = F.regexp_extract("_unit", UNIT_TEXT, 1)
    name = F.regexp_extract("_unit", UNIT_TEXT, 2)
    amount = F.when(number == "", 1.0).otherwise(number.cast("double")) / F.when(name == "g", 1000).otherwise(1)
    return (
        said.select(
            "*",
            F.col("_parts")[0].alias("commodity"),
            F.col("_parts")[1].alias("market_type"),
            F.when(name == "L", "L").otherwise("kg").alias("measure"),
            F.try_divide("local_price_usd", amount).alias("price_usd"),
        )
        .where("price_usd is not null")
        .drop("_parts", "_unit")
    )


def commodity_price_comparison(priced: DataFrame) -> DataFrame:
    """What a kilogram or litre of each commodity costs in each country and year:
    the median over all markets and pack sizes, beside the median of all countries.
    ``priced`` has iso3, label, Date, obs_date, local_price_usd and the delivery's
    loaded_at and row_id; of several deliveries only the last counts."""
    rows = priced.where(F.col("iso3").isNotNull() & F.col("label").isNotNull() & (F.col("local_price_usd") > 0))
    current = rows.groupBy(*PRODUCT, "Date").agg(
        latest_delivery("local_price_usd").alias("local_price_usd"), F.first("obs_date").alias("obs_date")
    )
    goods = ["commodity", "market_type", "measure"]
    by_country = with_unit_price(current).groupBy(*goods, "iso3", F.year("obs_date").cast("long").alias("Year"))
    costs = by_country.agg(F.count(F.lit(1)).alias("prices"), F.median("price_usd").alias("price_usd"))
    typical = F.median("price_usd").over(Window.partitionBy(*goods, "Year"))
    return costs.withColumn("typical_usd", typical)
