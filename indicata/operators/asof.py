"""As-of lookups through a daily calendar.

Spark has no as-of join. Instead of sorting the large fact table by key and
time (which sends every row of a hot key to one task), the sparse changes are
expanded into a dense daily calendar: one row per key and day with the value
in force on that day. The calendar grows with days x keys, not with the fact
table, so the fact side is joined to it with a plain equi-join on (key, day)
that is broadcast after a size check and needs no shuffle of the facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from indicata.operators.lookup import bounded_broadcast


def latest_per_key_day(
    events: DataFrame, key: str, day: str, value_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep, per (key, day), the values of the event that is last by
    ``order_by`` (partial aggregation keeps one candidate per partition)."""
    winner = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_w")
    return events.groupBy(key, day).agg(winner).select(key, day, "_w.*")


def daily_calendar(
    changes: DataFrame, key: str, day: str, value_columns: Sequence[str], end_day, out_day: str = "day"
) -> DataFrame:
    """Expand sparse per-(key, day) changes into one row per key and day,
    from each key's first change through ``end_day`` inclusive.

    ``changes`` must be unique per (key, day). Each change holds until the
    day before the key's next change; the last one holds through ``end_day``.
    """
    w = Window.partitionBy(key).orderBy(day)
    last = F.lit(end_day).cast("date")
    until = F.coalesce(F.date_sub(F.lead(day).over(w), 1), last)
    spans = changes.select(key, F.col(day).alias("_from"), until.alias("_until"), *value_columns)
    return spans.select(
        F.explode(F.sequence(F.col("_from"), F.col("_until"), F.expr("INTERVAL 1 DAY"))).alias(out_day),
        key,
        *value_columns,
    )


def asof_lookup(
    facts: DataFrame,
    calendar: DataFrame,
    fact_key: str,
    fact_day: str,
    cal_key: str,
    cal_day: str,
    end_day,
) -> DataFrame:
    """Left-join each fact to the calendar row in force on its day.

    Days after the calendar's last day take that last day's values; days
    before a key's first entry find nothing and keep nulls.
    """
    probe_day = F.least(F.col(fact_day), F.lit(end_day).cast("date"))
    cal = calendar.withColumnRenamed(cal_key, "_cal_key").withColumnRenamed(cal_day, "_cal_day")
    joined = facts.withColumn("_probe_day", probe_day).join(
        bounded_broadcast(cal, materialize=True),
        (F.col(fact_key) == F.col("_cal_key")) & (F.col("_probe_day") == F.col("_cal_day")),
        "left",
    )
    return joined.drop("_probe_day", "_cal_key", "_cal_day")
