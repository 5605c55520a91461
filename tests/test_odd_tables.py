"""The jobs on the table set with extra nulls, repeated rows and repeated
keys, against the same reference SQL."""

import os

import duckdb
import pytest
from compare import assert_same_rows, duck_rows, spark_rows
from stored_tables import TABLES, data_dir
from test_operator_jobs import CASES as OPERATOR_CASES
from test_reference_sql import CASES

from indicata import jobs, operator_jobs


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_on_odd_tables(name, spark, odd_duck, odd_dir):
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(odd_duck, CASES[name]), name)


@pytest.mark.parametrize("name", sorted(OPERATOR_CASES))
def test_operator_job_on_odd_tables(name, spark, odd_duck, odd_dir):
    df = getattr(operator_jobs, name)(spark, odd_dir)
    assert_same_rows(spark_rows(df), duck_rows(odd_duck, OPERATOR_CASES[name]), name)
