"""One entry point per corpus operator, each a function of ``(spark,
tables_root)`` that applies it to the stored tables with its usual parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from indicata.llm import (
    decontamination,
    filter_audit,
    html_text,
    jaccard_join,
    language_id,
    license_scan,
    packing,
    quality_rules,
    shared_lines,
    substring_dedup,
    token_files,
    warc,
)
from indicata.llm.tokens import read_vocabulary
from indicata.session import scratch_path


def _table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/{name}.parquet")


def quality(spark: SparkSession, tables_root: str) -> DataFrame:
    """Text statistics and verdict of every document."""
    judged = quality_rules.judge(_table(spark, tables_root, "documents"), ["doc_id"])
    return judged.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failure_rate",
    )


def similar_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Every document with the smallest id among those it links with."""
    joined = jaccard_join.join_similar(_table(spark, tables_root, "documents"))
    return joined.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    made = substring_dedup.remove_repeats(_table(spark, tables_root, "documents"), ["doc_id"])
    return made.select(F.col("row.doc_id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256")


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_benchmark_items(
        _table(spark, tables_root, "documents"), _table(spark, tables_root, "benchmark")
    )


def packed_sequences(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return packing_report(_table(spark, tables_root, "documents"))


def packing_report(documents: DataFrame) -> DataFrame:
    packed = packing.pack(documents, read_vocabulary("word_bpe_49k.json"))
    length = F.floor(F.octet_length("ids") / 4).alias("length")
    return packed.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of
    them; the others are held out."""
    documents = _table(spark, tables_root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language_id.learn(documents.where(~held_out))
    made = language_id.predict(documents.withColumn("held_out", held_out), model, ["doc_id", "held_out"])
    return made.select("row.doc_id", "row.held_out", "lang_pred", "score")


def license_notices(spark: SparkSession, tables_root: str) -> DataFrame:
    """Licence notices found in documents."""
    return license_scan.find_notices(_table(spark, tables_root, "documents"))


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """The main text of every page."""
    made = html_text.main_text(_table(spark, tables_root, "pages"), ["page_id", "url"])
    return made.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def token_archive(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where each document's ids lie in the token files, as read back from them."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(_table(spark, tables_root, "documents"), path, read_vocabulary("byte_bpe_50k.json"))
    n_tokens = F.floor(F.octet_length("ids") / 4).alias("n_tokens")
    return token_files.read_tokens(spark, path).select(F.col("id").alias("doc_id"), "start", n_tokens, F.crc32("ids").alias("ids_crc32"))


def web_archive(spark: SparkSession, tables_root: str) -> DataFrame:
    """The records of all pages, as read back from their archives."""
    path = scratch_path(spark, "warc")

    def page_id(uri: str) -> Column:
        return F.substring(uri, len(warc.PAGE_ID) + 1, 20).try_cast("long")

    warc.write_archives(_table(spark, tables_root, "pages"), path)
    return warc.read_archives(spark, path).select(
        page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id("refers_to").alias("refers_to"),
    )


def filter_interactions(spark: SparkSession, tables_root: str) -> DataFrame:
    """What each of five filters removes from each source, in any order of them."""
    return filter_audit.audit(_table(spark, tables_root, "documents"), _table(spark, tables_root, "labels"))


def lines_held_once(spark: SparkSession, tables_root: str) -> DataFrame:
    """What is left of every document without lines that an earlier one holds."""
    made = shared_lines.drop_shared_lines(_table(spark, tables_root, "documents"), ["doc_id"])
    return made.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
