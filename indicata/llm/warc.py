"""Write pages as WARC archives and read such archives back.

The reader splits files wherever a version line seems to begin, so that a large
plain archive is read by many tasks. A payload may hold such a line as well:
each piece says how long the record beginning there would be and thus where the
next one begins, and only pieces that this chain reaches from the start of the
file are records. The chain is followed by pointer jumping, in as many rounds as
the number of interruptions has binary digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indicata.operators.lookup import bounded_broadcast
from indicata.session import checkpoint_root, scratch_path

MARK = "WARC/1."
PAGE_ID = "urn:page:"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, four characters for five hex digits."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """One record per page in new archives below ``path``. Of pages with equal
    payloads that with the smallest id is a response, the others revisit it. A null
    page has an empty payload; line breaks in a url are escaped. Archives are
    compressed, one for each part of the table."""
    html = F.coalesce(pages[f"`{html_col}`"], F.lit(""))
    rows = pages.select(pages[f"`{id_col}`"].alias("id"), pages[f"`{url_col}`"].alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    firsts = rows.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    rows = rows.join(bounded_broadcast(firsts, materialize=True), "digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit(MARK + "1\r\nWARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <" + PAGE_ID),
        F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: "),
        url,
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <" + PAGE_ID), F.col("first").cast("string"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    # The writer adds the last line feed of each record.
    rows.select(F.concat(header, block, F.lit("\r\n\r")).alias("value")).write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _field(name: str, value: str) -> Column:
    return F.regexp_extract("head", f"(?i)(?:^|\r\n){name}: *{value}", 1)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, record_type, refers_to, payload_bytes, payload_digest,
    payload) of every record of the archives at ``path``, plain or compressed as a
    whole or by record. A revisit has no payload of its own; its size and digest
    are those of the page that it stands for. What follows a record whose length
    leads to no other record is not read."""
    checkpoint_root(spark)
    stored = scratch_path(spark, "warc-pieces")
    text = spark.read.option("lineSep", MARK).text(path)
    place = (F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"))
    pieces = text.select(*place, F.monotonically_increasing_id().alias("k"), "value")
    pieces.write.option("compression", "zstd").parquet(stored)
    pieces = spark.read.parquet(stored)
    # Nearly all pieces are whole records. Only the others are named, so that payloads stay where they are.
    others = bounded_broadcast(_not_whole(pieces), materialize=True)
    whole = pieces.join(others, "k", "left_anti").select("value")
    parts = pieces.select("k", "value").join(others.where("record IS NOT NULL"), "k")
    joined = parts.groupBy("file", "record").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("p"))
    return _records(whole.unionByName(joined.select(F.array_join("p.value", MARK).alias("value"))))


def _not_whole(pieces: DataFrame) -> DataFrame:
    """(k, file, at, record) of pieces that are no record by themselves; ``record``
    is where the record begins that they belong to, null outside of all records.

    A run is a sequence of pieces of one split in which each record ends where the
    next piece begins. Whoever enters a run leaves it at its end, so the chain is
    followed from run to run, not from record to record.
    """
    head = F.substring_index("value", "\r\n\r\n", 1)
    rows = pieces.select("file", "split", "k", (F.octet_length("value") + len(MARK)).cast("long").alias("size"), head.alias("head"))
    told = F.try_to_number(_field("Content-Length", "([0-9]+)"), F.lit("999999999999999999")).cast("long")
    rows = rows.withColumn("length", F.octet_length("head") + 8 + len(MARK) + told).drop("head").checkpoint()
    splits = rows.groupBy("file", "split").agg(F.sum("size").alias("bytes"))
    begin = F.sum("bytes").over(Window.partitionBy("file").orderBy("split")) - F.col("bytes")
    rows = rows.join(bounded_broadcast(splits.select("file", "split", begin.alias("begin")), materialize=True), ["file", "split"])
    inside = Window.partitionBy("file", "split").orderBy("k")
    rows = rows.withColumn("at", F.col("begin") + F.sum("size").over(inside) - F.col("size") - len(MARK))
    rows = rows.withColumn("next", F.when(F.col("at") >= 0, F.col("at") + F.col("length")))
    follows = F.coalesce(F.lag("next").over(inside) == F.col("at"), F.lit(False))
    rows = rows.withColumn("run", F.when(~follows, F.col("k"))).withColumn("run", F.max("run").over(inside))
    rows = rows.select("file", "k", "at", "next", "run").checkpoint()

    runs = rows.groupBy("file", "run").agg(F.max("at").alias("last"), F.max_by("next", "at").alias("exit")).checkpoint()
    targets = runs.select("file", F.col("exit").alias("at")).unionByName(runs.select("file", F.lit(0).cast("long").alias("at")))
    entries = rows.select("file", "at", "run").join(bounded_broadcast(targets.dropna().distinct(), materialize=True), ["file", "at"])
    entries = entries.join(runs, ["file", "run"]).checkpoint()
    reached = _reached(entries.select("file", "at", F.col("exit").alias("next")))
    entered = entries.join(reached, ["file", "at"]).groupBy("run").agg(F.min("at").alias("entry"), F.max("last").alias("last"))

    marked = rows.join(bounded_broadcast(entered, materialize=True), "run", "left")
    begins = F.coalesce(F.col("at") >= F.col("entry"), F.lit(False))
    ends = marked.withColumn("begins", begins).where(~F.col("begins") | (F.col("at") == F.col("last")))
    upto = Window.partitionBy("file").orderBy("at")
    ends = ends.withColumn("owner", F.max(F.when(F.col("begins"), F.struct("at", "next"))).over(upto))
    owned = F.col("begins") | (F.col("at") < F.col("owner.next"))
    ends = ends.select("k", "file", "at", F.when(owned, F.col("owner.at")).alias("record"))
    n_parts = F.count(F.lit(1)).over(Window.partitionBy("file", "record"))
    return ends.withColumn("n", n_parts).where("n > 1 OR record IS NULL").drop("n")


def _reached(jumps: DataFrame) -> DataFrame:
    """(file, at) of all pieces on the chain that begins at byte 0."""
    reached = jumps.where("at = 0").select("file", "at")
    ends = jumps.select("file", F.col("at").alias("next"))
    jumps = jumps.join(ends, ["file", "next"], "left_semi").checkpoint()
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "at"]).select("file", F.col("next").alias("at"))
        reached = reached.unionByName(further).checkpoint()
        second = jumps.select("file", F.col("at").alias("next"), F.col("next").alias("end"))
        jumps = jumps.join(second, ["file", "next"]).select("file", "at", F.col("end").alias("next")).checkpoint()
    return reached


def _records(texts: DataFrame) -> DataFrame:
    head = F.substring_index("value", "\r\n\r\n", 1)
    body = F.expr("substring(cast(value as binary), octet_length(head) + 5)")
    rows = texts.select(head.alias("head"), "value").withColumn("body", body)
    is_http = F.lower(_field("Content-Type", "([^\r;]*)")) == "application/http"
    http = F.when(is_http, F.concat(F.substring_index(F.col("body").cast("string"), "\r\n\r\n", 1), F.lit("\r\n\r\n")))
    rows = rows.withColumn("http", F.coalesce(http, F.lit(""))).withColumn("type", _field("WARC-Type", "([a-z]+)"))
    payload = F.expr("substring(body, octet_length(http) + 1, octet_length(body) - octet_length(http) - 4)")
    rows = rows.withColumn("payload", F.when(F.col("type") != "revisit", payload))
    told = F.regexp_extract("http", "(?i)\r\nContent-Length: *([0-9]+)", 1).try_cast("long")
    return rows.select(
        _field("WARC-Record-ID", "<([^>]*)>").alias("record_id"),
        F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", _field("WARC-Refers-To", "<([^>]*)>")).alias("refers_to"),
        F.coalesce(F.octet_length("payload").cast("long"), told).alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), _field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).alias("payload_digest"),
        "payload",
    )
