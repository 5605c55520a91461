"""The command line runs a job as its own application and writes its result."""

import os
import subprocess
import sys
from pathlib import Path

import duckdb

REPO = Path(__file__).resolve().parents[1]


def test_run_writes_a_new_folder(sf001, tmp_dir):
    out = os.path.join(tmp_dir, "debt_long")
    env = dict(os.environ, PYTHONPATH=str(REPO))
    cmd = [sys.executable, "-m", "indicata.cli", "run", "debt_long", "--tables", sf001, "--out", out]
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=600)
    rows = duckdb.sql(f"SELECT count(*) FROM read_parquet('{out}/*.parquet')").fetchall()[0][0]
    assert rows > 0
    # The folder now exists, so a second run refuses to touch it.
    again = subprocess.run(cmd, env=env, capture_output=True, timeout=600)
    assert again.returncode != 0
