"""The stored tables the jobs start from.

Each table is one parquet dataset named ``<name>.parquet`` under a root
folder. Reading by name keeps the jobs independent of where the data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FOOD_PRICES = "food_prices"
DEBT_INDICATORS = "debt_indicators"
HEALTH_INDICATORS = "health_indicators"
FX_SNAPSHOTS = "fx_snapshots"
CURRENCY_SYMBOLS = "currency_symbols"
CURRENCY_OVERRIDES = "currency_overrides"

RAW_TABLES = (FOOD_PRICES, DEBT_INDICATORS, HEALTH_INDICATORS)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; projections and filters reach the parquet scan."""
    return spark.read.parquet(table_path(root, name))
