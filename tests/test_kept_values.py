"""Values and rows that must come through unchanged, on made-up input."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import types as T

from indicata.operators.reshape import group_mean
from indicata.sources.csv import csv_scan_declared
from indicata.sources.snapshots import parse_snapshots
from indicata.sources.workbook import iter_first_sheet_rows


def test_group_mean_keeps_very_small_prices(spark):
    df = spark.createDataFrame([("A", 0.0000004), ("A", 0.0000004)], "k string, price double")
    assert group_mean(df, ["k"], "price", "mean").first()["mean"] == 0.0000004


def test_one_rate_written_as_text_leaves_the_others(spark):
    body = '{"result":"success","conversion_rates":{"EUR":"n/a","GBP":0.8,"CHF":null}}'
    row = parse_snapshots(spark.createDataFrame([(body,)], "body string")).first()
    assert row["successful"]
    assert row["conversion_rates"] == {"EUR": None, "GBP": 0.8, "CHF": None}


def test_iso_timestamps_with_any_offset_load(spark, tmp_dir):
    path = os.path.join(tmp_dir, "in.csv")
    texts = ["2020-01-01T00:00:00Z", "2020-01-01T00:00:00+00:00", "2020-01-01T02:00:00+02:00", "2020-01-01T00:00:00.000Z"]
    with open(path, "w", encoding="utf-8") as file:
        file.write("\n".join(["at", *texts]) + "\n")
    schema = T.StructType([T.StructField("at", T.TimestampType())])
    got = csv_scan_declared(spark, path, schema).selectExpr("unix_seconds(at) s").collect()
    assert {r.s for r in got} == {int(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc).timestamp())}
    assert len(got) == 4


def test_empty_workbook_rows_below_the_header_are_rows():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    related = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = [f"<row>{cell.format('name')}</row>", f"<row>{cell.format('a')}</row>", "<row></row>", f"<row>{cell.format('b')}</row>"]
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{related}"><sheets><sheet name="s" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{"".join(rows)}</sheetData></worksheet>')
    assert list(iter_first_sheet_rows(content.getvalue())) == [{0: "name"}, {0: "a"}, {}, {0: "b"}]
