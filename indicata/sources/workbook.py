"""Spreadsheet workbooks (.xlsx) as a Spark source.

Spark has no workbook reader, so each file is read whole with the
``binaryFile`` source and decoded by a vectorised ``mapInPandas`` step: one
task per file, many files in one job. Only the first sheet is read, with its
first row as the header. The decoder streams the sheet XML, so a large sheet
never needs its whole tree in memory.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The decoder runs in Python workers. Shipping this module's functions by
# value means executors need only the standard library and pandas, not this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOC_REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL = "http://schemas.openxmlformats.org/package/2006/relationships"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")
_BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    letters = _CELL_REF.match(ref).group(1)
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = workbook.find(f"{{{_MAIN}}}sheets/{{{_MAIN}}}sheet")
    rel_id = sheet.get(f"{{{_DOC_REL}}}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{{{_PKG_REL}}}Relationship"):
        if rel.get("Id") == rel_id:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook names a first sheet that it does not contain")


def _string_item_text(item) -> str:
    """Text of a shared or inline string: a plain <t>, or the <t> of each
    rich-text run <r>; phonetic hints (<rPh>) are not part of the text."""
    plain = item.find(f"{{{_MAIN}}}t")
    if plain is not None:
        return plain.text or ""
    parts = []
    for run in item.findall(f"{{{_MAIN}}}r"):
        t = run.find(f"{{{_MAIN}}}t")
        if t is not None:
            parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    out = []
    for _, elem in ET.iterparse(z.open("xl/sharedStrings.xml")):
        if elem.tag == f"{{{_MAIN}}}si":
            out.append(_string_item_text(elem))
            elem.clear()
    return out


def iter_first_sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Yield the first sheet's rows, from the first with a value on, as {column
    index: text}."""
    begun = False
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = _shared_strings(z)
        for _, elem in ET.iterparse(z.open(_first_sheet_path(z))):
            if elem.tag != f"{{{_MAIN}}}row":
                continue
            cells: dict[int, str] = {}
            for position, c in enumerate(elem.findall(f"{{{_MAIN}}}c")):
                ref = c.get("r")
                index = _column_index(ref) if ref else position
                kind = c.get("t")
                if kind == "inlineStr":
                    inline = c.find(f"{{{_MAIN}}}is")
                    value = _string_item_text(inline) if inline is not None else ""
                else:
                    v = c.find(f"{{{_MAIN}}}v")
                    if v is None:
                        continue
                    value = shared[int(v.text)] if kind == "s" else (v.text or "")
                cells[index] = value
            elem.clear()
            # Empty rows above the header are layout; below it they are data rows.
            begun = begun or bool(cells)
            if begun:
                yield cells


def _decode_files(columns: Sequence[str], path_column: str | None):
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = iter_first_sheet_rows(bytes(content))
                header = next(rows, None)
                if header is None:
                    continue
                by_name = {name: idx for idx, name in header.items()}
                picks = [by_name.get(name) for name in columns]
                buffer: list[list[str | None]] = []
                for cells in rows:
                    record = [cells.get(idx) if idx is not None else None for idx in picks]
                    if path_column is not None:
                        record.append(path)
                    buffer.append(record)
                    if len(buffer) >= _BATCH_ROWS:
                        yield pd.DataFrame(buffer, columns=_out_columns(columns, path_column), dtype=object)
                        buffer = []
                if buffer:
                    yield pd.DataFrame(buffer, columns=_out_columns(columns, path_column), dtype=object)

    return decode


def _out_columns(columns: Sequence[str], path_column: str | None) -> list[str]:
    return list(columns) + ([path_column] if path_column is not None else [])


def read_workbooks(
    spark: SparkSession,
    path: str | Sequence[str],
    columns: Sequence[str],
    glob: str = "*.xlsx",
    path_column: str | None = None,
) -> DataFrame:
    """Read the first sheet of every workbook under ``path`` as text columns.

    ``columns`` names the header cells to keep, in output order; a header the
    sheet lacks gives a null column. Empty cells are null and cell text is
    kept as written. With ``path_column`` each row also carries its file.
    """
    fields = [T.StructField(name, T.StringType(), True) for name in columns]
    if path_column is not None:
        fields.append(T.StructField(path_column, T.StringType(), True))
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_decode_files(list(columns), path_column), T.StructType(fields))
