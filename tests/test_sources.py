"""Readers and writers: exact round trips on small rows with awkward text."""

import datetime as dt
import io
import os
import tempfile
import zipfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from indicata.sources import csv as csv_io
from indicata.sources import extracts
from indicata.sources.schemas import DEBT_INDICATORS_SCHEMA, FOOD_PRICES_SCHEMA
from indicata.sources.snapshots import rates_scan
from indicata.sources.workbook import iter_first_sheet_rows, read_workbooks

# Invented rows: accents, a euro sign, commas, quotes, spaces, tokens that
# other readers treat as missing, an empty string and nulls.
FOOD_ROWS = [
    (1, "Côte d'Ivoire", "CIV", 'Rice "local", 25 kg', "2020-01-01", 1.5, 2.25, -3.0, "CFA", "high",
     dt.datetime(2020, 2, 1, 12, 30, 15, 123456)),
    (2, " Kenya ", "KEN", "NA", "2021-03", None, 0.0, None, "", "null", dt.datetime(2021, 4, 1)),
    (3, "Nepal", "NPL", "N/A", "01/02/2022", 10.0, 12345678.9, 0.5, "रू", "..", dt.datetime(2022, 3, 1)),
    (4, None, None, None, None, None, None, None, None, None, dt.datetime(2023, 1, 1)),
]


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=lambda r: r[0])


def test_food_csv_round_trip(spark, tmp_dir):
    src = spark.createDataFrame(FOOD_ROWS, FOOD_PRICES_SCHEMA)
    path = os.path.join(tmp_dir, "food")
    csv_io.csv_sink(src, path)
    back = extracts.read_food_csv(spark, path)
    assert back.schema == FOOD_PRICES_SCHEMA
    assert _rows(back) == _rows(src)


def test_food_csv_rejects_rows_that_do_not_fit(spark, tmp_dir):
    path = os.path.join(tmp_dir, "bad")
    os.makedirs(path)
    header = ",".join(f.name for f in FOOD_PRICES_SCHEMA.fields)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n1,A,AAA,l,2020-01-01,abc,1,1,$,low,2020-01-01T00:00:00.000000Z\n")
    with pytest.raises(Exception):
        extracts.read_food_csv(spark, path).collect()


def test_windows_1252_debt_csv(spark, tmp_dir):
    path = os.path.join(tmp_dir, "debt")
    os.makedirs(path)
    header = ",".join(f.name for f in DEBT_INDICATORS_SCHEMA.fields)
    # Invented rows; 'Curaçao' and the quotes exercise bytes 0x80-0x9F and
    # accented Latin-1 letters.
    lines = [
        header,
        '"São Tomé, Príncipe",STP,Bilateral – “official”,730,"Debt, total (€)",D.1,1,2,,4,5.5,0,-7,8',
        "Curaçao,CUW,World,WLD,Interest,D.2,,,,,,,,",
    ]
    with open(os.path.join(path, "part.csv"), "wb") as fh:
        fh.write("\r\n".join(lines).encode("cp1252"))
    back = extracts.read_debt_csv(spark, path)
    assert back.schema == DEBT_INDICATORS_SCHEMA
    by_code = {r["country_code"]: r for r in back.collect()}
    rows = [by_code["STP"], by_code["CUW"]]
    assert rows[0]["country_name"] == "São Tomé, Príncipe"
    assert rows[0]["counterpart_area_name"] == "Bilateral – “official”"
    assert rows[0]["counterpart_area_code"] == "730"
    assert rows[0]["series_name"] == "Debt, total (€)"
    assert [rows[0][f"yr{y}"] for y in range(2016, 2024)] == [1.0, 2.0, None, 4.0, 5.5, 0.0, -7.0, 8.0]
    assert rows[1]["country_name"] == "Curaçao"
    assert all(rows[1][f"yr{y}"] is None for y in range(2016, 2024))


def test_csv_scan_na_values(spark, tmp_dir):
    path = os.path.join(tmp_dir, "na")
    os.makedirs(path)
    with open(os.path.join(path, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write("a,b\nNA,1\nx,\n")
    kept = csv_io.csv_scan(spark, path).orderBy("a").collect()
    assert [r["a"] for r in kept] == ["NA", "x"]
    nulled = csv_io.csv_scan(spark, path, na_values=["NA"]).collect()
    assert sorted(r["a"] for r in nulled if r["a"] is not None) == ["x"]


def test_single_file_sink(spark, tmp_dir):
    path = os.path.join(tmp_dir, "one")
    csv_io.csv_sink(spark.range(1000).repartition(7), path, single_file=True)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    assert csv_io.csv_scan_staged(spark, path).count() == 1000


def _xlsx(rows, shared):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    strings = []

    def cell(ref, text):
        if shared:
            strings.append(text)
            return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{text}</t></is></c>'

    body = "".join(
        f'<row r="{i + 1}">' + "".join(cell(f"{chr(65 + j)}{i + 1}", v) for j, v in enumerate(r) if v is not None) + "</row>"
        for i, r in enumerate(rows)
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="A" sheetId="1" r:id="r9"/><sheet name="B" sheetId="2" r:id="r1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="r9" Target="/xl/worksheets/data.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/data.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>other</t></is></c></row></sheetData></worksheet>',
        )
        if shared:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
    return buf.getvalue()


def test_workbook_first_sheet_and_gaps(spark, tmp_dir):
    rows = [["country", "yr2020", "note"], ["Kenya", "..", None], ["Mali", None, "x"], ["Chad", "3.10", ""]]
    assert list(iter_first_sheet_rows(_xlsx(rows, shared=True)))[1] == {0: "Kenya", 1: ".."}
    for i, shared in enumerate((True, False)):
        with open(os.path.join(tmp_dir, f"book{i}.xlsx"), "wb") as fh:
            fh.write(_xlsx(rows, shared))
    df = read_workbooks(spark, tmp_dir, ["country", "yr2020", "missing"])
    got = sorted(tuple(r) for r in df.collect())
    expected = sorted([("Kenya", "..", None), ("Mali", None, None), ("Chad", "3.10", None)] * 2)
    assert got == expected


def test_rates_scan(spark, tmp_dir):
    path = os.path.join(tmp_dir, "rates")
    spark.createDataFrame(
        [('{"result":"success","conversion_rates":{"USD":1,"EUR":0.5,"XXX":null}}',)], "value string"
    ).write.text(path)
    got = {r["code"]: r["rate"] for r in rates_scan(spark, path).collect()}
    assert got == {"USD": 1.0, "EUR": 0.5, "XXX": None}


def test_rich_text_and_phonetic_runs():
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr(
            "xl/workbook.xml",
            f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="A" sheetId="1" r:id="r1"/></sheets></workbook>',
        )
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f"<sst {ns}><si><r><t>Ken</t></r><r><t>ya</t></r><rPh><t>ya</t></rPh></si></sst>",
        )
        z.writestr(
            "xl/worksheets/sheet1.xml",
            f'<worksheet {ns}><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c>'
            '<c r="C1" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c><c r="D1"><v>3.10</v></c></row>'
            "</sheetData></worksheet>",
        )
    assert list(iter_first_sheet_rows(buf.getvalue())) == [{0: "Kenya", 2: "ab", 3: "3.10"}]


FIELD = st.one_of(
    st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=10)
)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(FIELD, FIELD, st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False))), min_size=1, max_size=15))
def test_food_csv_round_trip_of_generated_text(spark, rows):
    # Rows generated for the test: any printable text, empty strings and nulls.
    records = [
        (i, country, "AAA", label, "2020-01-01", price, price, None, "$", "low", dt.datetime(2020, 1, 1))
        for i, (country, label, price) in enumerate(rows)
    ]
    src = spark.createDataFrame(records, FOOD_PRICES_SCHEMA)
    path = tempfile.mkdtemp(prefix="food-csv-")
    csv_io.csv_sink(src, os.path.join(path, "out"))
    back = extracts.read_food_csv(spark, os.path.join(path, "out"))
    assert _rows(back) == _rows(src)


def test_csv_files_stay_small_enough_to_share_among_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(csv_io, "ROWS_PER_FILE", 10)
    rows = spark.range(0, 35, 1, 1).selectExpr("id", "concat('line\\n', id) AS text")
    for name, single_file, files in (("many", False, 4), ("one", True, 1)):
        path = os.path.join(tmp_dir, name)
        csv_io.csv_sink(rows, path, single_file=single_file)
        assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == files
        assert sorted(csv_io.csv_scan_written(spark, path, rows.schema).collect()) == sorted(rows.collect())
