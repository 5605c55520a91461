"""Outputs that a later run replaces without deleting anything.

Every run writes into a new folder below the output's own and then publishes it
by adding a row to a small ledger there. Readers take the folder published last:
they never meet half a run, a run that fails changes nothing for them, and the
folders of earlier runs can be dropped by whoever owns the storage.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LEDGER = "published"


def new_version(out_dir: str) -> str:
    """A new folder for one run below ``out_dir``; names sort by start time."""
    return os.path.join(out_dir, f"run-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}")


def publish(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make ``version``, which must be complete, what readers of ``out_dir`` get."""
    entry = spark.range(1).select(F.lit(os.path.basename(version)).alias("version"), F.current_timestamp().alias("at"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, LEDGER))


def current_version(spark: SparkSession, out_dir: str) -> str:
    """The folder of ``out_dir`` that was published last."""
    entries = spark.read.parquet(os.path.join(out_dir, LEDGER))
    return os.path.join(out_dir, entries.agg(F.max_by("version", F.struct("at", "version"))).first()[0])
