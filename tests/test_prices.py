"""What must hold for the price index, its anomalies and the forecast."""

import math

import pytest
from pyspark.sql import functions as F

from indicata.plans import prices
from indicata.sources import tables as t


@pytest.fixture(scope="module")
def food(spark, sf001):
    return t.read_table(spark, sf001, t.FOOD_PRICES)


def by_key(df, *keys):
    return {tuple(row[k] for k in keys): row for row in df.collect()}


def test_scaling_one_product_leaves_the_index(food):
    before = by_key(prices.food_price_index(food), "iso3", "month")
    scale = F.when(F.col("label") < "M", 1000.0).otherwise(1.0)
    after = by_key(prices.food_price_index(food.withColumn("local_price", F.col("local_price") * scale)), "iso3", "month")
    assert before.keys() == after.keys()
    assert all(math.isclose(before[k].price_index, after[k].price_index, rel_tol=1e-9) for k in before)


def test_a_product_without_new_prices_counts_as_unchanged(spark):
    rows = [
        (1, "A", "rice", "2020-01-05", 10.0), (2, "A", "oil", "2020-01-06", 4.0),
        (3, "A", "rice", "2020-03-01", 40.0), (4, "A", "salt", "2020-03-02", 1.0),
        (5, "A", "rice", "2020-03-01", 20.0), (6, "A", "salt", "2020-04-02", 8.0),
        (7, "A", "oil", "2020-13-02", 9.0), (8, "A", "oil", "2020-04", 0.0), (9, None, "oil", "2020-04", 1.0),
    ]
    food = spark.createDataFrame(rows, "row_id long, iso3 string, label string, Date string, local_price double")
    food = food.withColumn("loaded_at", F.timestamp_seconds("row_id"))
    got = [(r.month, r.labels, r.price_index) for r in prices.food_price_index(food).orderBy("month").collect()]
    expected = [100, 100, 100 * 2 ** (1 / 2), 100 * 2 ** (1 / 2) * 8 ** (1 / 3)]
    assert [r[:2] for r in got] == [("2020-01", 2), ("2020-02", 0), ("2020-03", 2), ("2020-04", 1)]
    assert [r[2] for r in got] == pytest.approx(expected)


def test_later_prices_change_no_earlier_anomaly(food):
    all_rows = by_key(prices.food_price_anomalies(prices.food_price_index(food)), "iso3", "month")
    earlier = food.where(F.substring("Date", 1, 7) <= "2022-06")
    known = by_key(prices.food_price_anomalies(prices.food_price_index(earlier)), "iso3", "month")
    assert known
    for key, row in known.items():
        assert row.years == all_rows[key].years >= 3
        assert math.isclose(row.growth, all_rows[key].growth, rel_tol=1e-9)


def test_forecast_learns_from_the_past_only_and_beats_the_last_price(spark):
    import os

    food = t.read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), t.FOOD_PRICES)
    made = by_key(prices.food_price_forecast(food), "iso3", "label", "month")
    changed = food.withColumn("local_price", F.when(F.col("Date") >= "2025", 7.0).otherwise(F.col("local_price")))
    again = by_key(prices.food_price_forecast(changed), "iso3", "label", "month")
    assert made.keys() == again.keys()
    assert all(math.isclose(made[k].forecast_price, again[k].forecast_price, rel_tol=1e-9) for k in made)
    assert all(row.forecast_price > 0 for row in made.values())

    known = prices.monthly_prices(food).where(F.col("at") < 2025 * 12)
    last = by_key(known.groupBy("iso3", "label").agg(F.max_by("price", "at").alias("price")), "iso3", "label")
    came = [(k, row) for k, row in made.items() if row.actual_price is not None]
    error = sum(abs(math.log(row.forecast_price / row.actual_price)) for _, row in came) / len(came)
    repeated = sum(abs(math.log(last[k[:2]].price / row.actual_price)) for k, row in came) / len(came)
    assert len(came) > 1000 and error < 0.8 * repeated


def test_no_prices_no_rows(food):
    assert prices.food_price_index(food.limit(0)).count() == 0
    assert prices.food_price_forecast(food.limit(0)).count() == 0
