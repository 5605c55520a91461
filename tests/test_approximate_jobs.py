"""Jobs without an exact expected table, checked against their laws."""

import math

from pyspark.sql import functions as F

from indicata import jobs
from indicata.plans import audits, cleaning, currency


def test_label_count_within_ten_percent(spark, sf001):
    approx = {r["country"]: (r["rows"], r["labels_approx"]) for r in jobs.food_label_count_approx(spark, sf001).collect()}
    food = spark.read.parquet(f"{sf001}/food_prices.parquet").filter(F.col("country").isNotNull())
    exact = {
        r["country"]: (r["rows"], r["labels"])
        for r in food.groupBy("country").agg(F.count("*").alias("rows"), F.countDistinct("label").alias("labels")).collect()
    }
    assert set(approx) == set(exact)
    for country, (rows, labels) in exact.items():
        got_rows, got_labels = approx[country]
        assert got_rows == rows
        assert abs(got_labels - labels) <= 0.1 * labels, country


def test_quantiles_within_rank_error(spark, sf001):
    result = jobs.food_price_quantiles_usd_approx(spark, sf001).collect()
    symbols = spark.read.parquet(f"{sf001}/currency_symbols.parquet")
    overrides = spark.read.parquet(f"{sf001}/currency_overrides.parquet")
    fx = spark.read.parquet(f"{sf001}/fx_snapshots.parquet")
    used = cleaning.food_used_rows(spark.read.parquet(f"{sf001}/food_prices.parquet"))
    coded = currency.with_currency_code(used, symbols, overrides, "country")
    priced = currency.convert_currency(coded, currency.rates_from_snapshot(fx), ["local_price"], "code")
    prices = {}
    for r in priced.filter(F.col("local_price").isNotNull()).select("Year", "local_price").collect():
        prices.setdefault(r["Year"], []).append(r["local_price"])
    assert {r["Year"] for r in result} == set(prices)
    for r in result:
        values = sorted(prices[r["Year"]])
        n = len(values)
        assert r["rows"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"p{int(q * 100)} is not a price of year {r['Year']}"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n


def test_fuzzy_match_pairs_spelling_variants(spark):
    # Names made up for the test.
    food = spark.createDataFrame(
        [("Kenia", "KEN"), ("Egypt", "EGY"), ("Côte d'Ivoire", "CIV"), ("CHINA ", "CHN"), ("Narnia", None), ("Mali", "MLI")],
        "country string, iso3 string",
    )
    debt = spark.createDataFrame(
        [("Egypt, Arab Rep.", "EGY"), ("Cote d'Ivoire", "XCI"), ("China", "CHN"), ("Kenya", "KEN"), ("Mali", "MLI")],
        "country_name string, country_code string",
    )
    health = spark.createDataFrame(
        [("Narnia, Republic of", "NAR"), ("Malawi", "MWI")], "country_name string, country_code string"
    )
    out = {
        (r["food_name"], r["indicator_name"]): (r["match"], r["codes"])
        for r in audits.country_name_fuzzy_match(food, debt, health).collect()
    }
    assert out == {
        ("Kenia", "Kenya"): ("near", "same"),
        ("Egypt", "Egypt, Arab Rep."): ("normalized", "same"),
        ("Côte d'Ivoire", "Cote d'Ivoire"): ("normalized", "different"),
        ("CHINA ", "China"): ("normalized", "same"),
        ("Narnia", "Narnia, Republic of"): ("normalized", "missing"),
    }


def test_fuzzy_match_keeps_different_countries_apart(spark):
    pairs = [
        ("Congo, Dem. Rep.", "Congo, Rep."),
        ("Korea, Republic of", "Korea, Dem. People's Rep."),
        ("Iran", "Iraq"),
        ("Gambia", "Zambia"),
    ]
    names = [(name, None) for pair in pairs for name in pair]
    food = spark.createDataFrame([*names, ("Congo, Democratic Republic", None)], "country string, iso3 string")
    listed = spark.createDataFrame(names, "country_name string, country_code string")
    got = {(r["food_name"], r["indicator_name"]) for r in audits.country_name_fuzzy_match(food, listed, listed).collect()}
    assert got == {("Congo, Democratic Republic", "Congo, Dem. Rep.")}


def test_fuzzy_match_finds_what_brute_force_finds(spark, sf001):
    from indicata.plans.audits import name_key

    food = spark.read.parquet(f"{sf001}/food_prices.parquet")
    debt = spark.read.parquet(f"{sf001}/debt_indicators.parquet")
    health = spark.read.parquet(f"{sf001}/health_indicators.parquet")
    got = {(r["source"], r["food_name"], r["indicator_name"]) for r in audits.country_name_fuzzy_match(food, debt, health).collect()}
    food_keys = food.select(F.col("country").alias("a"), name_key(F.col("country")).alias("ka")).dropna().distinct()
    food_keys = [(r["a"], r["ka"]) for r in food_keys.collect()]
    # Brute force over all pairs of the (few) distinct names: the test's
    # yardstick for pairs one edit apart or with equal keys.
    expected = set()
    for source, table in (("debt", debt), ("health", health)):
        names = table.select("country_name").dropna().distinct()
        keys = {r["b"]: r["kb"] for r in names.select(F.col("country_name").alias("b"), name_key(F.col("country_name")).alias("kb")).collect()}
        for a, ka in food_keys:
            for b, kb in keys.items():
                if a != b and ka and (ka == kb or (ka not in keys.values() and _one_edit_apart(ka, kb))):
                    expected.add((source, a, b))
    assert expected <= got


def _one_edit_apart(a, b):
    at = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return bool(b) and (a[at + 1 :] == b[at + 1 :] or a[at + 1 :] == b[at:] or a[at:] == b[at + 1 :])
