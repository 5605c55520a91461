"""Command-line entry: run a job as its own Spark application.

    python -m indicata.cli stage --tables ROOT --out DIR [--single-file]
    python -m indicata.cli merge --staged DIR --tables ROOT --out DIR
    python -m indicata.cli run JOB --tables ROOT --out PATH [--format parquet|csv]
    python -m indicata.cli stream --landing GLOB --state DIR --checkpoint DIR [--files-per-batch N]

``stage`` and ``merge`` are the two applications of the split run: the first
cleans the three sources into staged CSV folders and ends its session; the
second starts fresh, joins those folders, converts prices with the currency tables
under ROOT and writes the finished panel. Either replaces what its last run
published in the same --out.
``stream`` brings the current-state table up to date with every delivery
that has landed, then stops; run it again after new deliveries.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from indicata import jobs
from indicata.session import RECOMMENDED_CONF
from indicata.sources import csv as csv_io
from indicata.sources import tables as t


def _session(app: str) -> SparkSession:
    # Batch runs need no web UI.
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _write(df, out: str, fmt: str) -> None:
    if fmt == "csv":
        csv_io.csv_sink(df, out)
    else:
        df.write.mode("errorifexists").parquet(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="indicata")
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("stage", help="clean the three sources into staged CSV folders")
    stage.add_argument("--tables", required=True)
    stage.add_argument("--out", required=True)
    stage.add_argument("--single-file", action="store_true")
    merge = sub.add_parser("merge", help="join the staged folders into the US-dollar panel")
    merge.add_argument("--staged", required=True)
    merge.add_argument("--tables", required=True)
    merge.add_argument("--out", required=True)
    run = sub.add_parser("run", help="run one job and write its result to a new --out")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    stream = sub.add_parser("stream", help="upsert every landed delivery into the current-state table")
    stream.add_argument("--landing", required=True)
    stream.add_argument("--state", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--files-per-batch", type=int, default=1)
    args = parser.parse_args(argv)

    from indicata.plans import staging

    spark = _session(f"indicata-{args.command}")
    try:
        if args.command == "stage":
            written = staging.staged_cleaning_run(
                spark,
                t.read_table(spark, args.tables, t.DEBT_INDICATORS),
                t.read_table(spark, args.tables, t.HEALTH_INDICATORS),
                t.read_table(spark, args.tables, t.FOOD_PRICES),
                args.out,
                single_file=args.single_file,
            )
            for row in written.collect():
                print(f"{row['stage']}\t{row['rows']}")
        elif args.command == "stream":
            from indicata.streaming.latest_revision import run_latest_revision_stream

            run_latest_revision_stream(spark, args.landing, args.state, args.checkpoint, args.files_per_batch)
        elif args.command == "merge":
            lookups = [t.read_table(spark, args.tables, n) for n in (t.CURRENCY_SYMBOLS, t.CURRENCY_OVERRIDES, t.FX_SNAPSHOTS)]
            staging.staged_merge_run(spark, args.staged, args.out, *lookups)
        else:
            job = getattr(jobs, args.job, None)
            if job is None:
                parser.error(f"unknown job {args.job!r}")
            _write(job(spark, args.tables), args.out, args.format)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
