"""Lasting row IDs of the panel, and reports made without joining it."""

import uuid

from compare import assert_same_rows, spark_rows
from pyspark.sql import functions as F

from indicata import jobs
from indicata.plans import panel

GROUP = ["country_name", "Year", "health_series_code", "counterpart_area_code", "debt_series_code"]


def ids_by_group(df):
    groups = {}
    for row in df.select("ID", *GROUP).collect():
        groups.setdefault(tuple(row)[1:], set()).add(row.ID)
    return groups


def test_ids_are_name_based_uuids(spark):
    names = ["", "Côte d'Ivoire", '["a","b"]', "x" * 500]
    made = spark.createDataFrame([(n,) for n in names], "name string").select("name", panel.name_uuid(F.col("name")).alias("id"))
    assert {r.name: r.id for r in made.collect()} == {n: str(uuid.uuid5(uuid.UUID(panel.ID_NAMESPACE), n)) for n in names}


def test_every_row_has_an_id_of_its_own(spark, sf001):
    rows = jobs.panel_load_export(spark, sf001)
    assert rows.columns == ["ID", *panel.PLAIN_NAMES]
    assert dict(rows.dtypes)["Year"] == "int"
    assert rows.select("ID").distinct().count() == rows.count()
    assert_same_rows(spark_rows(rows.drop("ID")), spark_rows(jobs.panel_usd(spark, sf001)))


def test_ids_depend_on_the_group_and_its_size_only(spark, sf001):
    food, health, debt = (side.checkpoint() for side in jobs.panel_sides(spark, sf001))
    health, debt = health.unionByName(health.limit(20)), debt.unionByName(debt.limit(20)).unionByName(debt.limit(5))
    before = ids_by_group(panel.panel_with_ids(food, health, debt))
    assert max(map(len, before.values())) >= 4
    revised = panel.panel_with_ids(
        food.withColumn("local_price", F.col("local_price") * 2),
        health.withColumn("Amount", -F.col("Amount")).repartition(7),
        debt.withColumn("Amount", F.rand(1)).where(F.col("`Series Code[External Debt]`") > "D").repartition(3),
    )
    after = ids_by_group(revised)
    assert after and all(before[group] == ids for group, ids in after.items())


def test_reports_do_not_join_the_panel(spark, sf001):
    for job in (jobs.food_report, jobs.debt_report):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert "LeftSemi" in plan and "Join Inner" not in plan.split("LeftSemi")[0]
