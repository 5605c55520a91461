"""The current-state table: merging is idempotent and order-free, and the
streaming job resumes after a stop without duplicates."""

import os

import pytest
from compare import normalized_rows
from pyspark.sql import functions as F

from indicata import jobs
from indicata.plans import revisions
from indicata.streaming.latest_revision import latest_revision_state, run_latest_revision_stream


@pytest.fixture(scope="module")
def food(spark):
    from stored_tables import data_dir

    return spark.read.parquet(os.path.join(data_dir(), "sf0.001", "food_prices.parquet"))


def _deliveries(food, n):
    lo, hi = food.agg(F.min("row_id"), F.max("row_id")).first()
    step = (hi - lo) // n + 1
    return [food.filter((F.col("row_id") >= lo + i * step) & (F.col("row_id") < lo + (i + 1) * step)) for i in range(n)]


def _state(spark, path):
    return normalized_rows([tuple(r) for r in revisions.current_state(spark, path).collect()])


def _expected(food):
    return normalized_rows([tuple(r) for r in revisions.latest_per_identity(food).collect()])


def test_upsert_is_idempotent_and_order_free(spark, food, tmp_dir):
    parts = _deliveries(food, 4)
    forward, backward = os.path.join(tmp_dir, "fwd"), os.path.join(tmp_dir, "bwd")
    for part in parts:
        revisions.upsert_latest(spark, forward, part)
    # A replay of an earlier batch, as after a failure.
    revisions.upsert_latest(spark, forward, parts[1])
    for part in reversed(parts):
        revisions.upsert_latest(spark, backward, part)
    expected = _expected(food)
    assert _state(spark, forward) == expected
    assert _state(spark, backward) == expected
    assert revisions.current_state(spark, forward).groupBy(*revisions.IDENTITY).count().filter("count > 1").count() == 0


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, food, tmp_dir):
    state = os.path.join(tmp_dir, "bucketed")
    revisions.upsert_latest(spark, state, food, buckets=16)
    before = revisions.newest_buckets(spark, state)
    assert len(before) == 16
    one = revisions.latest_per_identity(food).orderBy("row_id").limit(1)
    revised = one.withColumn("local_price", F.lit(12.5)).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 1 DAY"))
    # The number of buckets is the table's, whatever a later caller asks for.
    revisions.upsert_latest(spark, state, revised, buckets=3)
    after = revisions.newest_buckets(spark, state)
    assert after.keys() == before.keys()
    assert sum(after[b] != before[b] for b in before) == 1
    assert _state(spark, state) == _expected(food.unionByName(revised))
    # An older version, and rows without an identity, change no row.
    revisions.upsert_latest(spark, state, one.unionByName(one.withColumn("label", F.lit(None).cast("string"))))
    assert _state(spark, state) == _expected(food.unionByName(revised))


def test_a_batch_that_never_reached_the_ledger_is_not_read(spark, food, tmp_dir):
    state = os.path.join(tmp_dir, "halted")
    revisions.upsert_latest(spark, state, food)
    food.withColumn("_bucket", F.lit(0)).write.partitionBy("_bucket").parquet(os.path.join(state, "version-000000002-halted"))
    assert _state(spark, state) == _expected(food)


def test_a_kept_state_changes_only_delivered_identities(spark, food, tmp_dir):
    first, second = _deliveries(food, 2)
    state = os.path.join(tmp_dir, "kept-state")
    for name, part in (("first", first), ("second", second), ("none", food.limit(0))):
        part.write.parquet(os.path.join(tmp_dir, name, "food_prices.parquet"))
        got = jobs.food_latest_revision(spark, os.path.join(tmp_dir, name), state)
        expected = first if name == "first" else food
        assert normalized_rows([tuple(r) for r in got.collect()]) == _expected(expected)
    empty = jobs.food_latest_revision(spark, os.path.join(tmp_dir, "none"))
    assert empty.columns == list(revisions.STATE_COLUMNS) and empty.count() == 0


def test_stream_resumes_after_stop(spark, food, tmp_dir):
    landing, state, checkpoint = (os.path.join(tmp_dir, n) for n in ("landing", "state", "ckpt"))
    parts = _deliveries(food, 5)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(os.path.join(landing, f"delivery-{i}"))
    source = os.path.join(landing, "delivery-*")
    run_latest_revision_stream(spark, source, state, checkpoint)
    first = latest_revision_state(spark, state).count()
    assert first == revisions.latest_per_identity(parts[0].unionByName(parts[1])).count()
    # Running again with nothing new changes nothing.
    run_latest_revision_stream(spark, source, state, checkpoint)
    assert latest_revision_state(spark, state).count() == first
    for i, part in enumerate(parts[2:], start=2):
        part.write.parquet(os.path.join(landing, f"delivery-{i}"))
    run_latest_revision_stream(spark, source, state, checkpoint)
    assert normalized_rows([tuple(r) for r in latest_revision_state(spark, state).collect()]) == _expected(food)


def test_copies_are_dropped_before_rows_are_shuffled(spark, food, tmp_dir):
    one = food.where("country IS NOT NULL AND label IS NOT NULL AND Date IS NOT NULL").limit(1)
    one.write.parquet(os.path.join(tmp_dir, "one"))
    copies = spark.range(0, 5000, 1, 2).crossJoin(F.broadcast(spark.read.parquet(os.path.join(tmp_dir, "one"))))
    many = copies.withColumn("row_id", F.col("id")).drop("id")
    left = revisions.without_older_copies(many)
    assert sorted(r.row_id for r in left.collect()) == [2499, 4999]
    state = os.path.join(tmp_dir, "copies")
    for _ in range(2):
        revisions.upsert_latest(spark, state, many)
        assert [r.row_id for r in revisions.current_state(spark, state).collect()] == [4999]
