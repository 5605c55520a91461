"""Data-quality audits over the raw tables.

These answer questions the cleaning raises: which rows are repeats, which
names and codes disagree, which symbols are ambiguous, how the missing
markers are spread. All are aggregations with a map-side partial step, so a
hot country or symbol is reduced per partition before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicata.functions.columns import days_between_utc, is_decimal_text, iso_date_prefix
from indicata.operators.clean import q
from indicata.operators.lookup import bounded_broadcast, lookup_currency_code
from indicata.operators.profile import profile_columns

FOOD_CONTENT_COLUMNS = (
    "country",
    "iso3",
    "label",
    "Date",
    "baseline_local",
    "local_price",
    "variation_local",
    "local_currency",
    "local_range",
)

LATE_ARRIVAL_DAYS = 90


def raw_tables_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: type, row count, non-null count."""
    profiles = [
        profile_columns(df, name).select("table_name", "column_name", "data_type", "rows", "non_null")
        for name, df in tables.items()
    ]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


def currency_first_seen(food: DataFrame) -> DataFrame:
    """Each exact currency symbol (null included): first row id and rows."""
    return food.groupBy("local_currency").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("rows")
    )


def food_duplicate_rows(food: DataFrame) -> DataFrame:
    """Content delivered more than once: the nine content values (nulls
    equal), the number of copies and the first row id.

    Most rows are unique, so grouping the wide content directly would
    shuffle nearly the whole table. Instead a 64-bit hash of the content is
    counted first (an 8-byte shuffle with a map-side partial count); only
    rows whose hash occurs more than once are grouped exactly, which also
    resolves hash collisions. The set of repeated hashes is size-checked
    before it is broadcast.
    """
    keyed = food.select("row_id", *FOOD_CONTENT_COLUMNS).withColumn("_h", F.xxhash64(*FOOD_CONTENT_COLUMNS))
    repeated = keyed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_h")
    candidates = keyed.join(bounded_broadcast(repeated, materialize=True), "_h", "left_semi")
    return (
        candidates.groupBy(*FOOD_CONTENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("row_id").alias("first_row_id"))
        .filter(F.col("copies") > 1)
    )


def food_label_catalog(food: DataFrame) -> DataFrame:
    """Per exact (country, label): rows, first row id and delivery span."""
    return (
        food.filter(F.col("country").isNotNull() & F.col("label").isNotNull())
        .groupBy("country", "label")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("row_id").alias("first_row_id"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def food_label_count_approx(food: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country: exact rows and a HyperLogLog++ estimate of distinct
    labels (relative standard deviation ``rsd``; the sketch is merged
    map-side, so no label list is ever gathered)."""
    return (
        food.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("label", rsd).alias("labels_approx"))
    )


def country_identity_conflicts(food: DataFrame) -> DataFrame:
    """(iso3, country) pairs whose code occurs with another name or whose
    name occurs with another code, with their row counts."""
    pairs = (
        food.filter(F.col("iso3").isNotNull() & F.col("country").isNotNull())
        .groupBy("iso3", "country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    # pairs has one row per distinct pair: small next to the fact table.
    names_per_code = pairs.groupBy("iso3").agg(F.count(F.lit(1)).alias("_names"))
    codes_per_name = pairs.groupBy("country").agg(F.count(F.lit(1)).alias("_codes"))
    return (
        pairs.join(names_per_code, "iso3")
        .join(codes_per_name, "country")
        .filter((F.col("_names") > 1) | (F.col("_codes") > 1))
        .select("iso3", "country", "rows")
    )


def country_name_mismatch(food: DataFrame, debt: DataFrame, health: DataFrame) -> DataFrame:
    """Codes whose food name differs (exactly) from the debt or health name."""
    food_pairs = (
        food.select(F.col("iso3").alias("code"), F.col("country").alias("food_name"))
        .dropna()
        .distinct()
    )

    def indicator_pairs(df: DataFrame, source: str) -> DataFrame:
        return (
            df.select(F.col("country_code").alias("code"), F.col("country_name").alias("indicator_name"))
            .dropna()
            .distinct()
            .withColumn("source", F.lit(source))
        )

    indicators = indicator_pairs(debt, "debt").unionByName(indicator_pairs(health, "health"))
    return (
        food_pairs.join(indicators, "code")
        .filter(F.col("food_name") != F.col("indicator_name"))
        .select("code", "food_name", "indicator_name", "source")
        .distinct()
    )


def ambiguous_symbol_usage(food: DataFrame, symbols: DataFrame) -> DataFrame:
    """Symbols used by two or more country codes, with their row count and
    the code the symbol table maps them to."""
    usage = (
        food.filter(F.col("local_currency").isNotNull() & F.col("iso3").isNotNull())
        .groupBy(F.col("local_currency").alias("symbol"))
        .agg(F.countDistinct("iso3").alias("countries"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("countries") >= 2)
    )
    coded = lookup_currency_code(usage, symbols, column="symbol", output="code")
    return coded.select("symbol", "countries", "rows", "code")


def health_sentinel_audit(health: DataFrame) -> DataFrame:
    """Per year column: cells that are '..', null, numeric zero, other
    numbers, or anything else. The five counts add up to the row count."""
    year_columns = [c for c in health.columns if c.startswith("yr") and c[2:].isdigit()]
    args = [F.lit(len(year_columns))]
    for c in year_columns:
        args += [F.lit(int(c[2:])).cast("bigint"), q(c)]
    cells = health.select(F.stack(*args).alias("Year", "cell"))
    numeric = is_decimal_text("cell")
    value = F.when(numeric, F.col("cell").try_cast("double"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    sentinel = F.col("cell") == F.lit("..")
    return cells.groupBy("Year").agg(
        count_if(sentinel).alias("sentinel_cells"),
        count_if(F.col("cell").isNull()).alias("null_cells"),
        count_if(numeric & (value == 0)).alias("zero_cells"),
        count_if(numeric & (value != 0)).alias("numeric_cells"),
        count_if(F.col("cell").isNotNull() & ~sentinel & ~numeric).alias("other_cells"),
    )


def food_late_arrivals(food: DataFrame, threshold_days: int = LATE_ARRIVAL_DAYS) -> DataFrame:
    """Observations loaded more than ``threshold_days`` after their date."""
    dated = food.select("row_id", "country", iso_date_prefix("Date").alias("obs_date"), "loaded_at").filter(
        F.col("obs_date").isNotNull()
    )
    return dated.withColumn("days_late", days_between_utc("obs_date", "loaded_at")).filter(
        F.col("days_late") > threshold_days
    )


MONTH_TEXT = r"^[0-9]{4}-(0[1-9]|1[0-2])"


def food_price_monthly(food: DataFrame) -> DataFrame:
    """Mean local price per country and month ('YYYY-MM'), unrounded, for
    dates written year first; other date forms are left out."""
    return (
        food.filter(F.col("country").isNotNull() & F.col("local_price").isNotNull() & F.col("Date").rlike(MONTH_TEXT))
        .groupBy("country", F.substring("Date", 1, 7).alias("month"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("local_price").alias("mean_price"))
    )


def food_price_quantiles_usd(priced: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of ``price`` per Year.

    percentile_approx keeps a mergeable quantile summary per partition; its
    rank error is at most rows / ``accuracy``. The default, 0.1% of the rows,
    is a tenth of the 1% the report promises, with a smaller summary than
    Spark's default.
    """
    qs = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (
        priced.groupBy("Year")
        .agg(F.count(F.lit(1)).alias("rows"), qs.alias("_q"))
        .select("Year", "rows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )



# Accented Latin letters and their plain forms, for comparing names whose
# spelling differs only in accents.
ACCENTED = "áàâãäåāçćčéèêëēíìîïīñńóòôõöøōúùûüūýÿžšł"
PLAIN = "aaaaaaaccceeeeeiiiiinnooooooouuuuuyyzsl"

# Words that carry no identity in a country name ('Korea, Republic of',
# 'The Gambia', 'Egypt, Arab Rep.'). 'Democratic' and "people's" do: they tell
# the two Congos and the two Koreas apart.
NAME_FILLER_WORDS = ("the", "of", "and", "republic", "rep", "arab", "islamic")


def name_key(c: Column) -> Column:
    """A spelling-insensitive key for a country name: lower case, accents
    and punctuation removed, 'dem' spelled out, filler words dropped, remaining
    words sorted."""
    text = F.translate(F.lower(F.trim(c)), ACCENTED, PLAIN)
    text = F.regexp_replace(F.regexp_replace(text, "['’]", ""), r"[^a-z0-9 ]+", " ")
    text = F.regexp_replace(text, r"\bdem\b", "democratic")
    words = F.filter(F.split(F.trim(text), r"\s+"), lambda w: (w != "") & ~w.isin(list(NAME_FILLER_WORDS)))
    return F.array_join(F.array_sort(words), " ")


def deletion_variants(key: Column) -> Column:
    """The key itself and every string made by deleting one character of
    it. Two keys within one edit of each other (a typo, a dropped or an
    extra letter) share a variant, so an equi-join on variants finds them
    without comparing every pair of names."""
    return F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.length(key)),
            lambda i: F.concat(F.substring(key, F.lit(1), i), F.substring(key, i + 2, F.length(key) + 1)),
        )
    )


def country_name_fuzzy_match(
    food: DataFrame, debt: DataFrame, health: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Pair the food source's country spellings with the indicator sources'
    spellings of the same country.

    Names are reduced to :func:`name_key` (case, accents, punctuation,
    filler words and word order ignored). Equal keys match as 'normalized';
    keys that share a one-deletion variant and lie within ``max_distance``
    edits match as 'near' (typos such as 'Kenia' and 'Kenya'), unless the source
    has the food name's own key as well. Both tiers are
    equi-joins on keys, so no all-pairs comparison is made. Each pair reports
    both codes and whether they agree ('same', 'different' or 'missing'),
    and the edit distance between the raw names. Pairs whose names are
    exactly equal are left out.
    """
    food_names = (
        food.filter(F.col("country").isNotNull())
        .groupBy(F.col("country").alias("food_name"), F.col("iso3").alias("food_code"))
        .agg(F.count(F.lit(1)).alias("food_rows"))
        .withColumn("food_key", name_key(F.col("food_name")))
        .filter(F.col("food_key") != "")
    )

    def indicator_names(df: DataFrame, source: str) -> DataFrame:
        return (
            df.filter(F.col("country_name").isNotNull())
            .select(F.col("country_name").alias("indicator_name"), F.col("country_code").alias("indicator_code"))
            .distinct()
            .withColumn("source", F.lit(source))
        )

    indicators = indicator_names(debt, "debt").unionByName(indicator_names(health, "health"))
    indicators = indicators.withColumn("indicator_key", name_key(F.col("indicator_name"))).filter(
        F.col("indicator_key") != ""
    )
    food_variants = food_names.withColumn("_variant", F.explode(deletion_variants(F.col("food_key"))))
    indicator_variants = indicators.withColumn("_variant", F.explode(deletion_variants(F.col("indicator_key"))))
    pairs = (
        food_variants.join(indicator_variants, "_variant")
        .drop("_variant")
        .dropDuplicates(["food_name", "food_code", "indicator_name", "indicator_code", "source"])
        .filter(F.col("food_name") != F.col("indicator_name"))
        .filter(F.levenshtein("food_key", "indicator_key") <= max_distance)
    )
    # A name that its source knows is no typo of another ('Iran' and 'Iraq').
    known = indicators.select("source", F.col("indicator_key").alias("food_key")).distinct()
    same = pairs.filter(F.col("food_key") == F.col("indicator_key"))
    near = pairs.filter(F.col("food_key") != F.col("indicator_key")).join(known, ["source", "food_key"], "left_anti")
    pairs = same.unionByName(near)
    codes = (
        F.when(F.col("food_code").isNull() | F.col("indicator_code").isNull(), F.lit("missing"))
        .when(F.col("food_code") == F.col("indicator_code"), F.lit("same"))
        .otherwise(F.lit("different"))
    )
    match = F.when(F.col("food_key") == F.col("indicator_key"), F.lit("normalized")).otherwise(F.lit("near"))
    return pairs.select(
        "source",
        "food_name",
        "food_code",
        "indicator_name",
        "indicator_code",
        match.alias("match"),
        codes.alias("codes"),
        F.levenshtein("food_name", "indicator_name").alias("edit_distance"),
        "food_rows",
    )
