"""A small hand-made set of the six tables (all values invented for the
tests), in the stored layout, with the awkward cases the pipelines must
handle: empty years, zeros, '..', an excluded series, a first row that is
not the earliest, an excluded year, a 2025 price of 0.125, the yen sign in
China, a symbol without a rate, an unknown symbol and one country spelled
two ways."""

import datetime as dt
import json

DEBT_COLUMNS = ["country_name", "country_code", "counterpart_area_name", "counterpart_area_code",
                "series_name", "series_code"] + [f"yr{y}" for y in range(2016, 2024)]
HEALTH_COLUMNS = ["series_name", "series_code", "country_name", "country_code"] + [
    f"yr{y}" for y in range(2012, 2023)]
FOOD_COLUMNS = ["row_id", "country", "iso3", "label", "Date", "baseline_local", "local_price",
                "variation_local", "local_currency", "local_range", "loaded_at"]

STUNTING = "Prevalence of stunting, height for age (% of children under 5)"


def _debt(name, code, series, scode, y2019, y2020, y2021, y2022):
    return (name, code, "World", "WLD", series, scode, None, None, None, y2019, y2020, y2021, y2022, None)


DEBT_ROWS = [
    _debt("China", "CHN", "Debt stock, total", "D.STK", None, 1000.0, 0.0, 1200.0),
    _debt("China", "CHN", "Interest", "D.INT", 5.0, 10.0, 11.0, 12.0),
    _debt("Côte d'Ivoire", "CIV", "Interest", "D.INT", 1.0, 20.0, 21.0, 22.0),
    _debt("Mauritania", "MRT", "Interest", "D.INT", 1.0, 30.0, 31.0, 32.0),
    _debt("Kenya", "KEN", "Interest", "D.INT", 1.0, 40.0, None, 42.0),
    _debt("Viet Nam", "VNM", "Interest", "D.INT", 1.0, 50.0, 51.0, 52.0),
    _debt("Egypt, Arab Rep.", "EGY", "Interest", "D.INT", 1.0, 60.0, 61.0, 62.0),
]


def _health(series, scode, name, code, y2019, y2020, y2021, y2022):
    return (series, scode, name, code, None, None, None, None, None, None, None, y2019, y2020, y2021, y2022)


HEALTH_ROWS = [
    _health("Undernourishment", "H.UND", "China", "CHN", None, "2.5", "2.4", ".."),
    _health("Anemia", "H.ANE", "China", "CHN", "1", "15", "0", "0"),
    _health(STUNTING, "H.STU", "China", "CHN", "1", "4", "4", "4"),
    _health("Anemia", "H.ANE", "Côte d'Ivoire", "CIV", "1", "50", "51", "52"),
    _health("Anemia", "H.ANE", "Mauritania", "MRT", "1", "43", "44", "45"),
    _health("Anemia", "H.ANE", "Kenya", "KEN", "1", "28", "29", "30"),
    _health("Anemia", "H.ANE", "Viet Nam", "VNM", "1", "20", "21", "22"),
    _health("Anemia", "H.ANE", "Egypt, Arab Rep.", "EGY", "1", "27", "28", "29"),
]

_T0 = dt.datetime(2026, 1, 1, 0, 0, 0)

FOOD_ROWS = [
    (1, "China", "CHN", "Apples", "2020-03-01", 8.0, 16.0, 1.0, "¥", "high", _T0),
    (2, "China", "CHN", "Pears", "2020-01-01", 8.0, 32.0, 3.0, "¥", "high", _T0),
    (3, "China", "CHN", "Apples", "2020-05-01", 8.0, 800.0, None, "¥", "high", _T0),
    (4, "China", "CHN", "Apples", "2021-01-01", 8.0, 24.0, 2.0, "¥", "high", _T0),
    (5, "China", "CHN", "Apples", "2022-01-01", 8.0, 40.0, 4.0, "¥", "high", _T0),
    (6, "China", "CHN", "Apples", "2023-01-01", 8.0, 48.0, 5.0, "¥", "high", _T0),
    (7, "China", "CHN", "Apples", "2025-01-01", 8.0, 0.125, -1.0, "¥", "low", _T0),
    (8, "Côte d'Ivoire", "CIV", "Apples", "2020-01-01", 500.0, 1000.0, 1.0, "CFA", "high", _T0),
    (9, "Mauritania", "MRT", "Apples", "2020-01-01", 80.0, 80.0, 0.0, "UM", "flat", _T0),
    (10, "Kenya", "KEN", "Apples", "2020-01-01", 200.0, 200.0, 0.0, "KSh", "flat", _T0),
    (11, "Viet Nam", "VNM", "Apples", "2020-01-01", 9.0, 9.0, 0.0, "₫", "flat", _T0),
    (12, "Egypt", "EGY", "Apples", "2020-01-01", 20.0, 20.0, 0.0, "E£", "flat", _T0),
]

RATES = {"USD": 1, "CNY": 8, "JPY": 128, "EUR": 0.5, "XOF": 500, "INR": 80, "BRL": 5}
FX_ROWS = [
    (1, dt.datetime(2026, 1, 1), json.dumps({"result": "success", "base_code": "USD", "conversion_rates": RATES})),
    (2, dt.datetime(2026, 1, 2), json.dumps({"result": "error", "error-type": "quota-reached"})),
]
SYMBOL_ROWS = [("¥", "JPY"), ("CFA", "XOF"), ("UM", "MRO"), ("KSh", "KES"), ("E£", "EGP"), ("€", "EUR")]
OVERRIDE_ROWS = [("China", "CNY")]


def fixture_tables(spark):
    return {
        "debt_indicators": spark.createDataFrame(
            DEBT_ROWS, ", ".join(f"`{c}` {'double' if c.startswith('yr') else 'string'}" for c in DEBT_COLUMNS)
        ),
        "health_indicators": spark.createDataFrame(HEALTH_ROWS, ", ".join(f"`{c}` string" for c in HEALTH_COLUMNS)),
        "food_prices": spark.createDataFrame(
            FOOD_ROWS,
            "row_id bigint, country string, iso3 string, label string, Date string, baseline_local double, "
            "local_price double, variation_local double, local_currency string, local_range string, "
            "loaded_at timestamp",
        ),
        "fx_snapshots": spark.createDataFrame(FX_ROWS, "snapshot_id bigint, fetched_at timestamp, body string"),
        "currency_symbols": spark.createDataFrame(SYMBOL_ROWS, "symbol string, code string"),
        "currency_overrides": spark.createDataFrame(OVERRIDE_ROWS, "country string, code string"),
    }
