"""The split run: clean the three sources to staged CSV folders, then merge.

The first application cleans each source and leaves its staged table on
disk; the second reads the staged folders back, joins them, converts prices to
US dollars and writes the finished panel. Nothing passes between the two in
memory, so they can run as separate applications. A later run of either replaces
what the earlier one published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from indicata.plans import cleaning, panel
from indicata.sources.csv import csv_scan_written, csv_sink
from indicata.sources.published import current_version, new_version, publish

STAGES = ("debt_long", "health_long", "food_yearly")


def stage_path(out_dir: str, stage: str) -> str:
    return os.path.join(out_dir, stage)


def write_stages(
    debt_raw: DataFrame,
    health_raw: DataFrame,
    food_raw: DataFrame,
    out_dir: str,
    single_file: bool = False,
    mode: str = "intended",
) -> dict[str, int]:
    """Clean the three sources and write each to ``out_dir/<stage>`` as CSV
    with a header; ``out_dir`` must be new. ``single_file`` writes each
    stage as one part file (for small results handed to other tools). Returns the
    rows written per stage, counted while they are written."""
    outputs = {
        "debt_long": cleaning.debt_long(debt_raw, mode=mode),
        "health_long": cleaning.health_long(health_raw, mode=mode),
        "food_yearly": cleaning.food_yearly(food_raw, mode=mode),
    }
    rows = {}
    for stage, df in outputs.items():
        written = Observation()
        csv_sink(df.observe(written, F.count(F.lit(1)).alias("rows")), stage_path(out_dir, stage), single_file=single_file)
        rows[stage] = written.get.get("rows", 0)
    return rows


def staged_cleaning_run(
    spark: SparkSession,
    debt_raw: DataFrame,
    health_raw: DataFrame,
    food_raw: DataFrame,
    out_dir: str,
    single_file: bool = False,
) -> DataFrame:
    """Write the three staged tables, publish them as the current state of
    ``out_dir`` and return (stage, rows)."""
    version = new_version(out_dir)
    rows = write_stages(debt_raw, health_raw, food_raw, version, single_file)
    publish(spark, out_dir, version)
    return spark.createDataFrame(list(rows.items()), "stage string, rows long")


def read_stage(spark: SparkSession, staged: str, stage: str) -> DataFrame:
    """A staged table as it was before it was written."""
    schemas = {"debt_long": cleaning.DEBT_LONG, "health_long": cleaning.HEALTH_LONG, "food_yearly": cleaning.FOOD_YEARLY}
    return csv_scan_written(spark, stage_path(staged, stage), schemas[stage])


def merge_staged(spark: SparkSession, staged: str) -> DataFrame:
    """The staged tables joined into the local-currency panel."""
    return panel.panel_local(*(read_stage(spark, staged, s) for s in ("food_yearly", "health_long", "debt_long")))


def staged_merge_run(
    spark: SparkSession, stages_dir: str, out_dir: str, symbols: DataFrame, overrides: DataFrame, fx: DataFrame
) -> DataFrame:
    """The second application: make the US-dollar panel from the stages that
    ``stages_dir`` publishes, write it as a CSV folder with header, publish that
    in ``out_dir`` and return what was written, under plain column names."""
    staged = current_version(spark, stages_dir)
    tables = (read_stage(spark, staged, s) for s in ("food_yearly", "health_long", "debt_long"))
    usd = panel.panel_usd(*tables, symbols, overrides, fx)
    version = new_version(out_dir)
    csv_sink(usd, version)
    publish(spark, out_dir, version)
    return csv_scan_written(spark, version, usd.schema).toDF(*panel.PLAIN_NAMES)
