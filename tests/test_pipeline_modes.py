"""The cleaning pipelines and the panel on a hand-made fixture, in the
intended mode and in the two modes that reproduce the legacy jobs."""

import pytest
from fixture_tables import fixture_tables
from pyspark.sql import functions as F

from indicata.plans import cleaning, panel


@pytest.fixture(scope="module")
def tables(spark):
    return fixture_tables(spark)


def _stages(t, mode):
    return (
        cleaning.food_yearly(t["food_prices"], mode=mode),
        cleaning.health_long(t["health_indicators"], mode=mode),
        cleaning.debt_long(t["debt_indicators"], mode=mode),
    )


@pytest.mark.parametrize(
    "mode, debt, health, food, local",
    [("intended", 17, 18, 9, 8), ("pandas", 17, 20, 9, 12), ("spark", 18, 21, 9, 15)],
)
def test_row_counts_per_mode(tables, mode, debt, health, food, local):
    fy, hl, dl = _stages(tables, mode)
    assert dl.count() == debt
    assert hl.count() == health
    assert fy.count() == food
    assert panel.panel_local(fy, hl, dl, mode).count() == local


def test_spark_mode_panel_layout(tables):
    local = panel.panel_local(*_stages(tables, "spark"), "spark")
    assert local.columns[:2] == ["Year", "Country"]
    assert len(local.columns) == 20


def test_first_row_and_mean(tables):
    fy = cleaning.food_yearly(tables["food_prices"])
    rows = {(r["Country Name"], r["Year"]): r for r in fy.collect()}
    china_2020 = rows[("China", 2020)]
    # The first delivered row wins although Pears is dated earlier; the
    # incomplete 800 row is left out of the mean.
    assert china_2020["label"] == "Apples" and china_2020["local_price"] == 16.0
    assert china_2020["local_price_mean"] == 24.0
    assert ("China", 2023) not in rows
    assert rows[("China", 2025)]["local_price_mean"] == 0.12
    spark_rows = {(r["Country Name"], r["Year"]): r for r in cleaning.food_yearly(tables["food_prices"], mode="spark").collect()}
    assert spark_rows[("China", 2025)]["local_price_mean"] == 0.13


def _usd(tables, mode):
    fy, hl, dl = _stages(tables, mode)
    return panel.panel_usd(
        fy, hl, dl, tables["currency_symbols"], tables["currency_overrides"], tables["fx_snapshots"], mode
    )


def test_panel_usd_intended(tables):
    got = sorted(
        (
            r["Country Name"],
            r["Year"],
            r["local_currency"],
            r["local_price"],
            r["baseline_local"],
            r["local_price_mean"],
            r["Series Code[Health & Nutrition]"],
            r["Value[HEALTH]"],
            r["Series Code[External Debt]"],
            r["Value[DEBT]"],
        )
        for r in _usd(tables, "intended").collect()
    )
    expected = sorted(
        [
            ("China", 2020, "CNY", 2.0, 1.0, 3.0, "H.ANE", 15.0, "D.INT", 10.0),
            ("China", 2020, "CNY", 2.0, 1.0, 3.0, "H.ANE", 15.0, "D.STK", 1000.0),
            ("China", 2020, "CNY", 2.0, 1.0, 3.0, "H.UND", 2.5, "D.INT", 10.0),
            ("China", 2020, "CNY", 2.0, 1.0, 3.0, "H.UND", 2.5, "D.STK", 1000.0),
            ("China", 2021, "CNY", 3.0, 1.0, 3.0, "H.UND", 2.4, "D.INT", 11.0),
            ("Côte d'Ivoire", 2020, "XOF", 2.0, 1.0, 2.0, "H.ANE", 50.0, "D.INT", 20.0),
            ("Mauritania", 2020, "MRO", None, None, None, "H.ANE", 43.0, "D.INT", 30.0),
            ("Viet Nam", 2020, None, None, None, None, "H.ANE", 20.0, "D.INT", 50.0),
        ],
        key=lambda r: tuple(str(x) for x in r),
    )
    assert sorted(got, key=lambda r: tuple(str(x) for x in r)) == expected


@pytest.mark.parametrize(
    "table, column, left",
    [
        ("health_indicators", "country_code", 8),
        ("health_indicators", "series_code", 0),
        ("food_prices", "local_range", 0),
        ("food_prices", "local_currency", 0),
        ("debt_indicators", "counterpart_area_name", 0),
    ],
)
def test_two_dots_in_a_panel_column_drop_the_row(tables, table, column, left):
    changed = tables | {table: tables[table].withColumn(column, F.lit(".."))}
    assert _usd(changed, "intended").count() == left


def test_panel_usd_pandas_mode(tables):
    rows = _usd(tables, "pandas").collect()
    assert len(rows) == 10
    china = [r for r in rows if r["Country Name"] == "China"]
    by_year = {}
    for r in china:
        by_year.setdefault(r["Year"], set()).add((r["baseline_local"], r["local_price_mean"], r["local_price"]))
    assert by_year[2020] == {(0.25, 0.25, 2.0)}
    assert by_year[2021] == {(0.375, 0.375, 3.0)}
    assert by_year[2022] == {(0.625, 0.625, 5.0)}
    # Labels are swapped: the health measure sits under Value[DEBT].
    zeros = [r for r in china if r["Year"] == 2022]
    assert {r["Value[DEBT]"] for r in zeros} == {0.0}
    civ = [r for r in rows if r["Country Name"] == "Côte d'Ivoire"][0]
    assert civ["baseline_local"] == pytest.approx(0.004)
    with pytest.raises(ValueError):
        _usd(tables, "spark")
