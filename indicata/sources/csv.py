"""CSV reading and writing.

Exports arrive as CSV with a header row. The readers keep text as text (no
'NA'-style tokens become null unless asked), keep leading and trailing spaces,
and decode windows-1252 exports correctly. The writers write in parallel, one
part file per partition, and replace earlier output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WINDOWS_1252_NAMES = {"windows-1252", "cp1252", "cp-1252", "win-1252", "x-cp1252"}

# The bytes 0x80-0x9F are C1 controls in ISO-8859-1 but printable characters
# in windows-1252. Reading a windows-1252 file as ISO-8859-1 and translating
# these 32 code points gives the right text; the table is derived from
# Python's own codec rather than typed out (five bytes are unassigned and
# stay as they are).
_C1_BYTES = bytes(range(0x80, 0xA0))
_LATIN1_C1 = "".join(chr(b) for b in _C1_BYTES)
_CP1252_C1 = "".join(_C1_BYTES[i : i + 1].decode("cp1252", errors="replace") for i in range(len(_C1_BYTES)))
_PAIRS = [(a, b) for a, b in zip(_LATIN1_C1, _CP1252_C1) if b != "\ufffd"]
CP1252_FROM = "".join(a for a, _ in _PAIRS)
CP1252_TO = "".join(b for _, b in _PAIRS)

# Only an unquoted empty field is null. The CSV parser reports such a field
# as the configured null value and a quoted empty field ("") as the empty
# value; a null-value marker that never occurs in text keeps the two apart,
# so empty strings survive a round trip.
UNQUOTED_EMPTY = "\u0000"

_READ_TEXT_OPTIONS = {
    "header": "true",
    "nullValue": UNQUOTED_EMPTY,
    "emptyValue": "",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A file whose text may hold line breaks is read by one task, however large it is.
ROWS_PER_FILE = 250_000

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def fix_cp1252_text(c):
    """Translate ISO-8859-1-decoded text to what windows-1252 meant."""
    return F.translate(c, CP1252_FROM, CP1252_TO)


def fix_cp1252_name(name: str) -> str:
    return name.translate(str.maketrans(CP1252_FROM, CP1252_TO))


def _reader(spark: SparkSession, options: dict[str, str]):
    reader = spark.read
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    na_values: Iterable[str] = (),
    infer_schema: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV with a header. Only empty fields are null unless ``na_values``
    lists more tokens (such as 'NA'), which then become null in text columns.
    """
    options = dict(_READ_TEXT_OPTIONS, inferSchema=str(infer_schema).lower(), multiLine=str(multi_line).lower())
    df = _reader(spark, options).csv(path)
    tokens = list(na_values)
    if not tokens:
        return df
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns(
        {c: F.when(F.col(f"`{c}`").isin(tokens), F.lit(None)).otherwise(F.col(f"`{c}`")) for c in text_columns}
    )


def csv_scan_encoded(
    spark: SparkSession,
    path: str | Sequence[str],
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV in a given charset with every column as text.

    windows-1252 is read as ISO-8859-1 and corrected column by column (and in
    the header names), which is exact and needs no session-wide setting.
    """
    cp1252 = encoding.lower() in WINDOWS_1252_NAMES
    options = dict(
        _READ_TEXT_OPTIONS,
        inferSchema="false",
        multiLine=str(multi_line).lower(),
        encoding="iso-8859-1" if cp1252 else encoding,
    )
    df = _reader(spark, options).csv(path)
    if not cp1252:
        return df
    return df.select([fix_cp1252_text(F.col(f"`{c}`")).alias(fix_cp1252_name(c)) for c in df.columns])


def csv_scan_typed(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    encoding: str = "utf-8",
    multi_line: bool = False,
) -> DataFrame:
    """Read text CSV, check the header names against ``schema`` and cast each
    column strictly to its declared type (bad text fails the job)."""
    df = csv_scan_encoded(spark, path, encoding=encoding, multi_line=multi_line)
    expected = [f.name for f in schema.fields]
    if df.columns != expected:
        raise ValueError(f"CSV header {df.columns} does not match the declared columns {expected}")
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_declared(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: T.StructType,
    multi_line: bool = False,
) -> DataFrame:
    """Read UTF-8 CSV with a declared schema and no inference.

    The header must name the declared columns in order, and a row that does
    not fit the schema fails the read (FAILFAST). Only unquoted empty fields
    are null; a quoted empty field stays an empty string.
    """
    options = dict(
        _READ_TEXT_OPTIONS,
        mode="FAILFAST",
        enforceSchema="false",
        multiLine=str(multi_line).lower(),
    )
    return _reader(spark, options).schema(schema).csv(path)


def csv_scan_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read back what :func:`csv_sink` wrote, value for value.

    Fields are read as text and cast to the types of ``schema``, so that nothing
    is guessed: codes made of digits stay text, line breaks inside text survive,
    and empty text is not null.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    options = dict(_READ_TEXT_OPTIONS, mode="FAILFAST", enforceSchema="false", multiLine="true")
    text = _reader(spark, options).schema(as_text).csv(path)
    return text.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def csv_scan_staged(spark: SparkSession, directory: str) -> DataFrame:
    """Read a folder of CSV part files written by :func:`csv_sink` with types
    taken from the data. Where the schema is known, :func:`csv_scan_written` also
    keeps codes made of digits as text."""
    return _reader(spark, dict(_READ_TEXT_OPTIONS, inferSchema="true", multiLine="true")).csv(directory)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with a header into a new folder, one part file per
    partition and ROWS_PER_FILE rows. An existing folder is an error: earlier output
    is never deleted, so each run writes its own folder.

    With ``single_file`` the result goes through one final shuffle into one
    part file; the work before it stays parallel (unlike ``coalesce(1)``,
    which would pull the whole upstream plan into one task).
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode("errorifexists").option("maxRecordsPerFile", 0 if single_file else ROWS_PER_FILE)
    for key, value in _WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)
