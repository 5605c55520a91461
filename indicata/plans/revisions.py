"""Current state of price observations.

An observation is identified by its exact (country, label, Date) text. It
can be delivered again with another price (a revision); the current version
is the one loaded last, ties going to the larger row id. Because "latest"
is a maximum, merging is idempotent and order-free: merging the same
delivery twice, or deliveries in any order, gives the same state. That is
what lets a stream replay a batch after a failure without duplicates.

The state table is split into buckets by a hash of the identity. An upsert
merges its delivery into the buckets that it touches, writes these anew and then
names them in a small ledger; the other buckets stay as they are. Readers take the
newest version of each bucket, which holds every identity once, so reading needs no
merging, and an upsert that fails halfway changes nothing for them. Nothing is
deleted: whoever owns the storage can drop versions that the ledger no longer
names as newest. A table takes one upsert at a time.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from indicata.session import scratch_path

IDENTITY = ("country", "label", "Date")
STATE_COLUMNS = (
    "row_id",
    "country",
    "iso3",
    "label",
    "Date",
    "baseline_local",
    "local_price",
    "variation_local",
    "local_currency",
    "local_range",
    "loaded_at",
)
BUCKET = "_bucket"
PART = "_part"
# Buckets of a new table. An upsert rewrites whole buckets, so that a table of many
# terabytes needs thousands. Up to PARTS tasks share the work on a bucket.
DEFAULT_BUCKETS = 16
PARTS = 16


def _identified(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in IDENTITY:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def latest_per_identity(df: DataFrame) -> DataFrame:
    """The latest version of each identity (by loaded_at, then row_id);
    rows with a null identity part are skipped.

    An aggregation rather than a ranking window: its map-side partial step
    keeps one candidate per identity and partition, so even an identity
    delivered millions of times (one group of copies holding a large share
    of the table) reaches its reducer as a handful of rows.
    """
    winner = F.max_by(F.struct(*STATE_COLUMNS), F.struct("loaded_at", "row_id")).alias("_w")
    return _identified(df).groupBy(*IDENTITY).agg(winner).select(*[F.col(f"_w.{c}") for c in STATE_COLUMNS])


def without_older_copies(df: DataFrame) -> DataFrame:
    """Identified rows without those that a later version in the same batch of rows
    replaces. Needs no shuffle, and leaves few rows of an identity delivered
    millions of times. Rows come out sorted by identity, which compresses well."""

    def run(batches):
        for batch in batches:
            keys = [(c, "ascending") for c in (*IDENTITY, "loaded_at", "row_id")]
            rows = batch.take(pc.sort_indices(batch, sort_keys=keys, null_placement="at_start"))
            replaced = np.ones(max(rows.num_rows - 1, 0), bool)
            for c in IDENTITY:
                column = rows.column(c)
                replaced &= pc.equal(column[:-1], column[1:]).to_numpy(zero_copy_only=False)
            yield rows.filter(pa.array(np.append(~replaced, True)[: rows.num_rows]))

    identified = _identified(df.select(*STATE_COLUMNS))
    return identified.mapInArrow(run, identified.schema)


def _ledger(spark: SparkSession, state_path: str) -> DataFrame | None:
    """(bucket, version, number, buckets) of every bucket ever written, or None
    before the first upsert that had rows."""
    try:
        return spark.read.parquet(os.path.join(state_path, "ledger"))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def newest_buckets(spark: SparkSession, state_path: str) -> dict[int, str]:
    """The version that each bucket was last written in."""
    ledger = _ledger(spark, state_path)
    if ledger is None:
        return {}
    # At most one row per bucket.
    return dict(ledger.groupBy("bucket").agg(F.max_by("version", "number")).collect())


def _read_buckets(spark: SparkSession, state_path: str, versions: dict[int, str]) -> DataFrame:
    paths = [os.path.join(state_path, version, f"{BUCKET}={bucket}") for bucket, version in sorted(versions.items())]
    return spark.read.parquet(*paths).select(*STATE_COLUMNS)


def upsert_latest(spark: SparkSession, state_path: str, delivery: DataFrame, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge a delivery into the current-state table at ``state_path``; a new
    table gets that many ``buckets`` and keeps them.

    Copies of one observation are dropped where they are read, so that they never
    meet in one task; then one shuffle brings delivered and stored versions together.
    """
    ledger = _ledger(spark, state_path)
    number = 1
    if ledger is not None:
        last = ledger.agg(F.max("number"), F.max("buckets")).first()
        number, buckets = last[0] + 1, last[1]
    identity = F.xxhash64(*IDENTITY)
    bucket = F.pmod(identity, F.lit(buckets)).cast("int")
    rows = without_older_copies(delivery)
    if ledger is not None:
        # Read back from files, the delivery is the same each time it is used.
        delivered = scratch_path(spark, "delivery")
        rows.write.parquet(delivered)
        rows = spark.read.schema(rows.schema).parquet(delivered)
        touched = {row[0] for row in rows.select(bucket).distinct().collect()}
        stored = {b: version for b, version in newest_buckets(spark, state_path).items() if b in touched}
        if stored:
            rows = _read_buckets(spark, state_path, stored).unionByName(rows)
    placed = rows.withColumn(PART, F.pmod(identity, F.lit(buckets * PARTS))).repartition(PART)
    newest_first = Window.partitionBy(PART, *IDENTITY).orderBy(F.desc("loaded_at"), F.desc("row_id"))
    merged = placed.withColumn("_rank", F.row_number().over(newest_first)).where("_rank = 1")
    merged = merged.select(*STATE_COLUMNS, bucket.alias(BUCKET))
    version = f"version-{number:09d}-{uuid.uuid4().hex[:8]}"
    written = os.path.join(state_path, version)
    merged.write.partitionBy(BUCKET).parquet(written)
    try:
        made = spark.read.parquet(written).select(F.col(BUCKET).alias("bucket")).distinct()
    except AnalysisException as error:
        # A delivery without a single identified row leaves a folder without data.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    entry = made.select("bucket", F.lit(version).alias("version"), F.lit(number).alias("number"), F.lit(buckets).alias("buckets"))
    entry.coalesce(1).write.mode("append").parquet(os.path.join(state_path, "ledger"))


def current_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-state table: one row per identity with the 11 observation columns."""
    versions = newest_buckets(spark, state_path)
    if not versions:
        raise FileNotFoundError(f"no state table at {state_path}")
    return _read_buckets(spark, state_path, versions)
