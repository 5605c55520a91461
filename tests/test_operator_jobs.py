"""Each single-operator job against its reference SQL over the stored tables."""

import pytest
from compare import assert_same_rows, duck_rows, spark_rows, spark_types_of

from indicata import operator_jobs
from indicata.plans.operator_sql import OPERATOR_SQL

CASES = dict(OPERATOR_SQL)


@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_job_matches_reference_sql(name, spark, duck, sf001):
    df = getattr(operator_jobs, name)(spark, sf001)
    expected = duck.sql(CASES[name]).description
    assert df.columns == [d[0] for d in expected]
    assert [t for _, t in df.dtypes] == spark_types_of(expected)
    assert_same_rows(spark_rows(df), duck_rows(duck, CASES[name]), name)
