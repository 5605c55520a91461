"""Readers for the delivered extracts of the three sources.

* food prices: UTF-8 CSV read with the declared schema (no inference); a row
  that does not fit fails the read.
* external debt: windows-1252 CSV; the six text columns stay text (area
  codes made of digits stay '730', not 730), the year columns are doubles.
* health and nutrition: windows-1252 CSV, or spreadsheet workbooks; every
  cell stays text, so '..' and '3.10' keep their exact form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from indicata.sources.csv import csv_scan_declared, csv_scan_encoded, csv_scan_typed, csv_sink
from indicata.sources.schemas import DEBT_INDICATORS_SCHEMA, FOOD_PRICES_SCHEMA, HEALTH_INDICATORS_SCHEMA
from indicata.sources.workbook import read_workbooks


def read_food_csv(spark: SparkSession, path: str | Sequence[str], multi_line: bool = False) -> DataFrame:
    """Read food price CSV files with the declared schema.

    Files stay splittable (several tasks per large file) unless
    ``multi_line`` is set for extracts whose quoted fields hold line breaks;
    a record broken by such a line break does not fit the schema and fails
    the read rather than producing a wrong row.
    """
    return csv_scan_declared(spark, path, FOOD_PRICES_SCHEMA, multi_line=multi_line)


def read_debt_csv(spark: SparkSession, path: str | Sequence[str], encoding: str = "windows-1252") -> DataFrame:
    return csv_scan_typed(spark, path, DEBT_INDICATORS_SCHEMA, encoding=encoding, multi_line=True)


def read_health_csv(spark: SparkSession, path: str | Sequence[str], encoding: str = "windows-1252") -> DataFrame:
    return csv_scan_typed(spark, path, HEALTH_INDICATORS_SCHEMA, encoding=encoding, multi_line=True)


def health_workbook_ingest(spark: SparkSession, workbooks: str | Sequence[str], out_dir: str) -> DataFrame:
    """Read the first sheet of every health workbook under ``workbooks`` in
    one job, write the combined table as a CSV folder at ``out_dir`` and
    return the table as read back from it."""
    columns = [f.name for f in HEALTH_INDICATORS_SCHEMA.fields]
    csv_sink(read_workbooks(spark, workbooks, columns), out_dir)
    return csv_scan_encoded(spark, out_dir, multi_line=True)
