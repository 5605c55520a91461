"""The split run: staged CSV folders on disk, then a merge that reads only them."""

import os

import pytest
from compare import assert_same_rows, spark_rows

from indicata import jobs
from indicata.plans import cleaning, panel, staging
from indicata.sources import tables as t
from indicata.sources.csv import csv_scan_written, csv_sink
from indicata.sources.published import current_version, new_version, publish


def currency_tables(spark, root):
    return [t.read_table(spark, root, n) for n in (t.CURRENCY_SYMBOLS, t.CURRENCY_OVERRIDES, t.FX_SNAPSHOTS)]


def test_merge_of_staged_folders_equals_the_panel(spark, sf001, tmp_dir):
    stages, out = os.path.join(tmp_dir, "stages"), os.path.join(tmp_dir, "panel")
    raw = [t.read_table(spark, sf001, n) for n in (t.DEBT_INDICATORS, t.HEALTH_INDICATORS, t.FOOD_PRICES)]
    staging.staged_cleaning_run(spark, *raw, stages, single_file=True)
    staged = current_version(spark, stages)
    for stage in staging.STAGES:
        assert len([f for f in os.listdir(os.path.join(staged, stage)) if f.endswith(".csv")]) == 1
    expected = jobs.panel_usd(spark, sf001)
    merged = staging.staged_merge_run(spark, stages, out, *currency_tables(spark, sf001))
    assert tuple(merged.columns) == panel.PLAIN_NAMES
    assert [kind for _, kind in merged.dtypes] == [kind for _, kind in expected.dtypes]
    assert_same_rows(spark_rows(merged), spark_rows(expected))
    assert_same_rows(spark_rows(staging.merge_staged(spark, staged)), spark_rows(jobs.panel_local(spark, sf001)))


def test_a_second_run_replaces_what_the_first_published(spark, sf001, tmp_dir):
    debt = t.read_table(spark, sf001, t.DEBT_INDICATORS)
    health, food = t.read_table(spark, sf001, t.HEALTH_INDICATORS), t.read_table(spark, sf001, t.FOOD_PRICES)
    first = {r.stage: r.rows for r in staging.staged_cleaning_run(spark, debt, health, food, tmp_dir).collect()}
    assert first == {
        "debt_long": jobs.debt_long(spark, sf001).count(),
        "health_long": jobs.health_long(spark, sf001).count(),
        "food_yearly": jobs.food_yearly(spark, sf001).count(),
    }
    again = staging.staged_cleaning_run(spark, debt.limit(0), health, food, tmp_dir).collect()
    assert {r.stage: r.rows for r in again} == first | {"debt_long": 0}
    staged = current_version(spark, tmp_dir)
    assert staging.read_stage(spark, staged, "debt_long").count() == 0
    assert staging.read_stage(spark, staged, "food_yearly").count() == first["food_yearly"]


def test_an_unpublished_run_changes_nothing_for_readers(spark, tmp_dir):
    done = new_version(tmp_dir)
    publish(spark, tmp_dir, done)
    spark.range(3).write.parquet(new_version(tmp_dir))
    assert current_version(spark, tmp_dir) == done


# Made up to be hard on a CSV reader.
ODD_TEXTS = ["007", "NA", "null", "", None, " x ", 'say "hi"', "a,b", "café", "two\nlines", "cr\r\nlf", '"', "\\", "\\\"", "#1", "1e5", "true"]


@pytest.mark.parametrize("files", [1, 3])
def test_values_survive_the_files(spark, tmp_dir, files):
    rows = [(x, y, 0.1 + k / 3, 2**53 + k) for k, (x, y) in enumerate(zip(ODD_TEXTS, reversed(ODD_TEXTS)))]
    rows += [(None, None, None, None), ("", "", 1.2345678901e300, -1)]
    df = spark.createDataFrame(rows, "`Series Code[x]` string, b string, c double, d long")
    path = os.path.join(tmp_dir, "odd")
    csv_sink(df.repartition(files), path)
    assert sorted(map(repr, map(tuple, csv_scan_written(spark, path, df.schema).collect()))) == sorted(map(repr, rows))


def test_schemas_of_staged_tables(spark, sf001):
    assert jobs.debt_long(spark, sf001).dtypes == spark.createDataFrame([], cleaning.DEBT_LONG).dtypes
    assert jobs.health_long(spark, sf001).dtypes == spark.createDataFrame([], cleaning.HEALTH_LONG).dtypes
    assert jobs.food_yearly(spark, sf001).dtypes == spark.createDataFrame([], cleaning.FOOD_YEARLY).dtypes
