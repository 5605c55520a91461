"""Row order, which the multiset comparisons cannot see."""

from indicata import jobs, operator_jobs
from indicata.operators import profile
from indicata.sources import tables as t


def _key(values):
    # Ascending with nulls last, column by column.
    return tuple((v is None, v) for v in values)


def test_sort_rows_is_ascending_with_nulls_last(spark, sf001):
    rows = [(r["Country Name"], r["Year"]) for r in operator_jobs.sort_rows(spark, sf001).collect()]
    assert rows == sorted(rows, key=_key)


def test_first_rows_are_the_smallest(spark, sf001):
    everything = sorted(
        ((r["Country Name"], r["Year"]) for r in jobs.food_yearly(spark, sf001).collect()), key=_key
    )
    top = [(r["Country Name"], r["Year"]) for r in operator_jobs.first_rows(spark, sf001).collect()]
    assert top == everything[:5]


def test_reports_keep_their_order(spark, sf001):
    panel = jobs.panel_usd(spark, sf001)
    food_rows = sorted(
        {(r["Country Name"], r["Year"], r["label"], r["local_price"]) for r in panel.collect()}, key=_key
    )
    got = [(r["Country Name"], r["Year"], r["label"], r["local_price"]) for r in jobs.food_report(spark, sf001).collect()]
    assert got == food_rows[:5]
    debt_rows = sorted(
        {(r["Country Name"], r["Year"], r["Series Name[External Debt]"], r["Value[DEBT]"]) for r in panel.collect()},
        key=_key,
    )
    got = [
        (r["Country Name"], r["Year"], r["Series Name[External Debt]"], r["Value[DEBT]"])
        for r in jobs.debt_report(spark, sf001).collect()
    ]
    assert got == debt_rows[:100]


def test_distinct_values_in_order_of_first_appearance(spark, sf001):
    food = t.read_table(spark, sf001, t.FOOD_PRICES)
    got = [r["local_currency"] for r in profile.distinct_values(food, "local_currency", "row_id").collect()]
    seen = []
    for r in food.select("row_id", "local_currency").orderBy("row_id").collect():
        if r["local_currency"] not in seen:
            seen.append(r["local_currency"])
    assert got == seen
