"""Declared schemas of the delivered extracts."""

from pyspark.sql import types as T

FOOD_PRICES_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("iso3", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("Date", T.StringType(), True),
        T.StructField("baseline_local", T.DoubleType(), True),
        T.StructField("local_price", T.DoubleType(), True),
        T.StructField("variation_local", T.DoubleType(), True),
        T.StructField("local_currency", T.StringType(), True),
        T.StructField("local_range", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

DEBT_TEXT_COLUMNS = (
    "country_name",
    "country_code",
    "counterpart_area_name",
    "counterpart_area_code",
    "series_name",
    "series_code",
)
DEBT_YEARS = tuple(range(2016, 2024))
DEBT_INDICATORS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in DEBT_TEXT_COLUMNS]
    + [T.StructField(f"yr{y}", T.DoubleType(), True) for y in DEBT_YEARS]
)

HEALTH_TEXT_COLUMNS = ("series_name", "series_code", "country_name", "country_code")
HEALTH_YEARS = tuple(range(2012, 2023))
HEALTH_INDICATORS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in HEALTH_TEXT_COLUMNS]
    + [T.StructField(f"yr{y}", T.StringType(), True) for y in HEALTH_YEARS]
)
