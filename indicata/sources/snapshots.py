"""Saved responses of the exchange-rate service.

A response body is JSON: ``{"result": "success", "base_code": "USD",
"conversion_rates": {"CODE": units per USD, ...}}`` on success, or
``{"result": "error", "error-type": "..."}``. Bodies are parsed with the
native ``from_json``; a body that does not parse yields nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.functions.columns import utc_date

BODY_SCHEMA = "result string, base_code string, conversion_rates map<string,string>, `error-type` string"


def parse_snapshots(fx: DataFrame) -> DataFrame:
    """Add ``result``, ``conversion_rates``, ``error_type`` and ``successful``.

    A snapshot is successful when its body parses, ``result`` is 'success' and
    ``conversion_rates`` is a JSON object. A rate that is not a number is null
    and leaves the others as they are.
    """
    parsed = F.from_json(F.col("body"), BODY_SCHEMA)
    return (
        fx.withColumn("_parsed", parsed)
        .withColumn("result", F.col("_parsed.result"))
        .withColumn("conversion_rates", F.transform_values("_parsed.conversion_rates", lambda _, rate: rate.try_cast("double")))
        .withColumn("error_type", F.col("_parsed")["error-type"])
        .withColumn(
            "successful",
            F.coalesce((F.col("result") == F.lit("success")) & F.col("conversion_rates").isNotNull(), F.lit(False)),
        )
        .drop("_parsed")
    )


def successful_snapshots(fx: DataFrame) -> DataFrame:
    """snapshot_id, fetched_at, fetched_day (UTC) and conversion_rates of the
    successful snapshots."""
    return (
        parse_snapshots(fx)
        .filter(F.col("successful"))
        .select("snapshot_id", "fetched_at", utc_date("fetched_at").alias("fetched_day"), "conversion_rates")
    )


def rates_scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read saved rate documents as (code, rate) rows in units per USD.

    Documents are JSON lines (one response per line) or, with
    ``multi_line``, one pretty-printed response per file.
    """
    docs = spark.read.schema("conversion_rates map<string,double>").option("multiLine", str(multi_line).lower())
    return docs.json(path).select(F.explode("conversion_rates").alias("code", "rate"))
