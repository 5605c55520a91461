"""Keep the current state of price observations up to date from a stream.

Deliveries of price rows land as parquet files in a folder. A Structured
Streaming query reads them in micro-batches and upserts each batch into the
current-state table (see :mod:`indicata.plans.revisions`). Progress lives in
the query's checkpoint folder: after a stop, a restart resumes from the last
committed batch. A batch that was running when the query stopped is replayed; the
merge is idempotent, so a replay changes nothing in the current state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from indicata.plans.revisions import current_state, upsert_latest

FOOD_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("iso3", T.StringType(), True),
        T.StructField("label", T.StringType(), True),
        T.StructField("Date", T.StringType(), True),
        T.StructField("baseline_local", T.DoubleType(), True),
        T.StructField("local_price", T.DoubleType(), True),
        T.StructField("variation_local", T.DoubleType(), True),
        T.StructField("local_currency", T.StringType(), True),
        T.StructField("local_range", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)


def deliveries_stream(spark: SparkSession, landing_path: str, files_per_batch: int | None = None) -> DataFrame:
    """Price deliveries as a stream of parquet files, oldest first."""
    reader = spark.readStream.schema(FOOD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_path)


def run_latest_revision_stream(
    spark: SparkSession,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    files_per_batch: int | None = None,
) -> None:
    """Process every delivery available now, then stop.

    Run it again (same paths) when new files have landed: only the new files
    are read, and the state table is brought up to date. Without ``files_per_batch``
    a backlog is one batch, so each bucket of the table is rewritten once at most.
    """

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, state_path, batch)

    query = (
        deliveries_stream(spark, landing_path, files_per_batch)
        .writeStream.foreachBatch(upsert_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_revision_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The current-state table the stream maintains."""
    return current_state(spark, state_path)
