"""Properties of the pipelines over the stored tables, and a brute-force
check of the yearly reduction on generated rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from indicata import jobs
from indicata.plans import cleaning
from indicata.sources import tables as t


def test_unpivot_gives_rows_times_years(spark, sf001):
    debt = t.read_table(spark, sf001, t.DEBT_INDICATORS)
    complete = debt.filter(cleaning.debt_complete(debt)).count()
    all_years = cleaning.debt_long(debt, mode="spark").count()
    assert all_years == complete * len(cleaning.YEARS)


def test_food_yearly_is_unique_per_key(spark, sf001):
    fy = jobs.food_yearly(spark, sf001)
    assert fy.count() == fy.select("Country Name", "Year").distinct().count()


def test_panel_size_is_sum_of_products(spark, sf001):
    keys = ["Year", "Country Name"]
    food = jobs.food_yearly(spark, sf001).groupBy(*keys).agg(F.count("*").alias("f"))
    health = jobs.health_long(spark, sf001).groupBy(*keys).agg(F.count("*").alias("h"))
    debt = jobs.debt_long(spark, sf001).groupBy(*keys).agg(F.count("*").alias("d"))
    expected = food.join(health, keys).join(debt, keys).select(F.sum(F.col("f") * F.col("h") * F.col("d"))).first()[0]
    assert jobs.panel_local(spark, sf001).count() == expected


def test_lookups_keep_every_row(spark, sf001):
    food = t.read_table(spark, sf001, t.FOOD_PRICES)
    coded = jobs.currency_code_lookup(spark, sf001)
    assert coded.count() == food.count()
    assert coded.select("row_id").distinct().count() == food.count()


def test_repartitioned_input_gives_the_same_result(spark, sf001):
    food = t.read_table(spark, sf001, t.FOOD_PRICES)
    a = sorted(tuple(r) for r in cleaning.food_yearly(food).collect())
    b = sorted(tuple(r) for r in cleaning.food_yearly(food.repartition(13, "label")).collect())
    assert a == b


def brute_force_food_yearly(rows):
    """Plain-Python statement of the yearly reduction."""
    content = ["country", "iso3", "label", "baseline_local", "local_price", "variation_local", "local_currency", "local_range"]
    groups = defaultdict(list)
    for r in rows:
        date = r["Date"]
        if date is None or "2023" in date or "2024" in date:
            continue
        head = date[:4]
        if len(head) != 4 or not head.isdigit():
            continue
        if any(r[c] is None for c in content):
            continue
        groups[(r["country"], int(head))].append(r)
    out = set()
    for (country, year), members in groups.items():
        first = min(members, key=lambda r: r["row_id"])
        total = sum(Decimal(repr(m["local_price"])) for m in members)
        mean = float(total) / len(members)
        rounded = round(mean * 100) / 100  # Python's round is half to even on the double
        out.add((country, first["iso3"], first["label"], first["baseline_local"], first["local_price"],
                 first["variation_local"], first["local_currency"], first["local_range"], year, rounded))
    return out


DATES = st.sampled_from(
    ["2020-01-05", "2020-07-01", "2021-03", "2019/12/31", "15/02/2020", " 2020-01-01", "20200101T202300",
     "2022-02-02T10:00:00", "2023-01-01", "2024-05-05", "20a0-01-01", None]
)
PRICES = st.one_of(st.none(), st.integers(min_value=0, max_value=100000).map(lambda c: c / 100))
ROW = st.fixed_dictionaries(
    {
        "country": st.sampled_from(["China", "Kenya", "KENYA", "Kenya ", None]),
        "iso3": st.sampled_from(["CHN", "KEN", None]),
        "label": st.sampled_from(["Rice", "Maize (white) - Retail - X market, kg", ""]),
        "Date": DATES,
        "baseline_local": PRICES,
        "local_price": PRICES,
        "variation_local": st.one_of(st.none(), st.floats(min_value=-50, max_value=50, allow_nan=False)),
        "local_currency": st.sampled_from(["¥", "KSh", "Ksh", " ¥", ""]),
        "local_range": st.sampled_from(["low", "high", None]),
    }
)


@settings(max_examples=12, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40))
def test_food_yearly_matches_brute_force(spark, rows):
    # Rows generated for the test; row ids follow list order.
    records = [dict(r, row_id=i + 1, loaded_at=dt.datetime(2025, 1, 1)) for i, r in enumerate(rows)]
    schema = (
        "row_id bigint, country string, iso3 string, label string, Date string, baseline_local double, "
        "local_price double, variation_local double, local_currency string, local_range string, loaded_at timestamp"
    )
    columns = [c.split()[0] for c in schema.split(", ")]
    df = spark.createDataFrame([tuple(r[c] for c in columns) for r in records], schema)
    got = {tuple(r) for r in cleaning.food_yearly(df).collect()}
    assert got == brute_force_food_yearly(records)
