"""Find benchmark questions in documents, also with other numbers and names.

Every word that holds a digit, is a unit of measure or begins with a capital
stands for a slot: it is replaced by a placeholder of its type. Windows of
``WINDOW`` words are matched by hash in this form, so that a question whose
parameters were changed still meets its original. The same windows are also matched
word for word, which finds copies in other letter case and questions of little but
slots. Case and punctuation around words never matter. A match counts if enough
words match in one alignment and the slots are filled consistently: equal words of
the question stand against equal words of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.operators.lookup import bounded_broadcast

WINDOW = 8
MIN_PLAIN_WORDS = 4
MIN_MATCHED_WORDS = 13

NUMBER, UNIT, NAME = 0, 1, 2
PUNCTUATION = ".,;:!?\"'()[]{}«»“”‘’¿¡-–—*_"
UNITS = (
    "% °C °F mm cm m km mi ft in mg g kg t lb lbs oz ml l s sec min h hr hrs Hz kHz MHz W kW kWh V A J kJ "
    "meter meters metre metres kilometer kilometers kilometre kilometres mile miles feet foot inch inches yard yards "
    "gram grams kilogram kilograms pound pounds ounce ounces liter liters litre litres gallon gallons second seconds "
    "minute minutes hour hours day days week weeks month months year years degree degrees dollar dollars cent cents euro euros"
).split()


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def plain(word: Column) -> Column:
    """A word without what may differ between copies."""
    return F.lower(F.btrim(word, F.lit(PUNCTUATION)))


def coded(words: Column) -> Column:
    """For each word a hash of its plain form, ``name``, and ``code``: its slot type,
    or the same hash if it fills no slot.

    One pattern finds both capitals and digits, and only words that are named like a
    unit are compared with the units themselves, as most words are neither."""
    units = [F.xxhash64(plain(F.lit(unit))) for unit in UNITS]

    def code(w: Column, name: Column) -> Column:
        unit = name.isin(units) & F.rtrim(w, F.lit(".,;:!?")).isin(UNITS)
        marked = F.when(w.rlike("[0-9]"), NUMBER).when(unit, UNIT).otherwise(NAME)
        return F.when(w.rlike("[0-9]|^[\"'(]*\\p{Lu}"), marked).when(unit, UNIT).otherwise(name)

    names = F.transform(words, lambda w: F.struct(w.alias("word"), F.xxhash64(plain(w)).alias("name")))
    return F.transform(names, lambda x: F.struct(x["name"].alias("name"), code(x["word"], x["name"]).alias("code")))


def _is_slot(code: Column) -> Column:
    return code.between(NUMBER, NAME)


def _windows(coded_words: Column, lengths: Iterable[int]) -> Column:
    """For each length two arrays with a hash for the window from each word on: first of
    the words themselves, then of their template form. Texts with fewer words have none.

    A window's hash comes from those of its two halves, so that each word is hashed a
    few times only. The outer transform binds its array, so that it is computed once for
    each text."""

    def doubled(names: Column, offset: int) -> Column:
        n = F.greatest(F.size(names) - offset, F.lit(0))
        return F.zip_with(F.slice(names, 1, n), F.slice(names, offset + 1, n), lambda a, b: F.xxhash64(a, b))

    def hashed(names: Column, length: int) -> Column:
        if length == 1:
            return names
        reach = 1 << (length - 1).bit_length() - 1
        return _once(hashed(names, reach), lambda halves: doubled(halves, length - reach))

    forms = [coded_words[kind] for kind in ("name", "code")]
    return F.array(*[F.array(*[hashed(form, n) for form in forms]) for n in lengths])


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _item_windows(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(item_id, item_size, item_at, window) for all windows of each item; one with fewer
    words is a window. In template form a window counts if at least ``MIN_PLAIN_WORDS``
    of its words fill no slot, since slots alone say too little."""
    size = F.size("coded")
    width = F.least(F.lit(WINDOW), size)
    items = benchmark.select(benchmark[f"`{id_col}`"].alias("item_id"), coded(words_of(benchmark[f"`{text_col}`"])).alias("coded"))
    found = (
        items.where(size > 0)
        .select("*", F.posexplode(F.get(_windows(F.col("coded"), range(1, WINDOW + 1)), width - 1)).alias("form", "windows"))
        .select("*", F.posexplode("windows").alias("item_at", "window"))
    )
    plain_words = F.size(F.filter(F.slice(F.col("coded.code"), F.col("item_at") + 1, width), lambda c: ~_is_slot(c)))
    telling = (F.col("form") == 0) | (plain_words >= F.least(F.lit(MIN_PLAIN_WORDS), width))
    return found.where(telling).select("item_id", size.alias("item_size"), "item_at", "window").distinct()


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, item_id, n_words, n_slots, verbatim) for each item that a
    document holds: the words matched in the longest alignment, how many of them
    are slots, and whether all slots are filled as in the item, case and punctuation
    aside.

    Null and empty texts match nothing. Items shorter than ``MIN_MATCHED_WORDS``
    must match from end to end. Rows with the same id are one document.
    """
    items = bounded_broadcast(_item_windows(benchmark, item_id_col, item_text_col), materialize=True)
    text = documents[f"`{text_col}`"]
    rows = documents.select(documents[f"`{id_col}`"].alias("doc_id"), text.alias("text"))
    short = items.where(F.col("item_size") < WINDOW).select("item_size").distinct().collect()
    lengths = [WINDOW, *sorted(row["item_size"] for row in short)]
    hits = (
        rows.select("doc_id", coded(words_of(F.col("text"))).alias("coded"))
        .select("doc_id", F.explode(F.flatten(_windows(F.col("coded"), lengths))).alias("windows"))
        .select("doc_id", F.posexplode("windows").alias("at", "window"))
        .join(items, "window")
    )
    width = F.least(F.lit(WINDOW), F.col("item_size"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + width - 1))))
    aligned = (
        hits.withColumn("shift", F.col("at") - F.col("item_at"))
        .groupBy("doc_id", "item_id", "shift", "item_size")
        .agg(F.collect_set("at").alias("places"))
        .select("doc_id", "item_id", "shift", "item_size", covered.alias("covered"))
        .withColumn("n_words", F.size("covered"))
        .where(F.col("n_words") >= F.least(F.lit(MIN_MATCHED_WORDS), F.col("item_size")))
        .select("*", F.array_min("covered").alias("low"), F.array_max("covered").alias("high"))
    )
    return _with_consistent_slots(aligned, rows, benchmark, item_id_col, item_text_col)


def _with_consistent_slots(aligned, rows, benchmark, item_id_col, item_text_col) -> DataFrame:
    spans = bounded_broadcast(aligned.withColumnRenamed("doc_id", "found_id"), materialize=True)
    items = benchmark.select(
        benchmark[f"`{item_id_col}`"].alias("i"),
        words_of(benchmark[f"`{item_text_col}`"]).alias("item_words"),
        coded(words_of(benchmark[f"`{item_text_col}`"]))["code"].alias("item_slots"),
    )
    length = F.col("high") - F.col("low") + 1
    cut = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("found_id"))).join(bounded_broadcast(items, materialize=True), F.col("item_id").eqNullSafe(F.col("i")))
    first = F.col("low") - F.col("shift") + 1
    triples = F.arrays_zip(
        F.slice("item_slots", first, length).alias("slot"),
        F.transform(F.slice("item_words", first, length), plain).alias("a"),
        F.transform(F.slice(words_of(F.col("text")), F.col("low") + 1, length), plain).alias("b"),
    )
    filled = F.filter(
        triples, lambda t, k: _is_slot(t["slot"]) & t["b"].isNotNull() & F.array_contains("covered", F.col("low") + k)
    )
    return (
        cut.select("doc_id", "item_id", "n_words", filled.alias("f"))
        .checkpoint()
        .select(
            "doc_id",
            "item_id",
            "n_words",
            F.size("f").alias("n_slots"),
            F.size(F.array_distinct(F.transform("f", lambda t: F.struct(t["a"], t["b"])))).alias("pairs"),
            F.size(F.array_distinct(F.transform("f", lambda t: t["a"]))).alias("from_item"),
            F.forall("f", lambda t: t["a"] == t["b"]).alias("verbatim"),
        )
        .where("pairs = from_item")
        .groupBy("doc_id", "item_id")
        .agg(F.max("n_words").alias("n_words"), F.max("n_slots").alias("n_slots"), F.max("verbatim").alias("verbatim"))
    )


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item."""
    found = find_benchmark_items(documents, benchmark, id_col, text_col).select(F.col("doc_id").alias("found_id")).distinct()
    return documents.join(
        bounded_broadcast(found, materialize=True), documents[f"`{id_col}`"].eqNullSafe(F.col("found_id")), "left_anti"
    )
