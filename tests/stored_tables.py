"""Where the stored tables lie and what they are called."""

import os

TABLES = (
    "food_prices",
    "debt_indicators",
    "health_indicators",
    "fx_snapshots",
    "currency_symbols",
    "currency_overrides",
)


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
