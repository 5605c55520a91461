"""Reference SQL (DuckDB dialect) for the audits."""


def _profile(table: str, columns: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, '{kind}' AS data_type,
       count(*) AS rows, count("{name}") AS non_null FROM {table}"""
        for name, kind in columns
    )


_FOOD_COLUMNS = [
    ("row_id", "bigint"),
    ("country", "string"),
    ("iso3", "string"),
    ("label", "string"),
    ("Date", "string"),
    ("baseline_local", "double"),
    ("local_price", "double"),
    ("variation_local", "double"),
    ("local_currency", "string"),
    ("local_range", "string"),
    ("loaded_at", "timestamp"),
]
_DEBT_COLUMNS = [(c, "string") for c in (
    "country_name", "country_code", "counterpart_area_name", "counterpart_area_code", "series_name", "series_code"
)] + [(f"yr{y}", "double") for y in range(2016, 2024)]
_HEALTH_COLUMNS = [(c, "string") for c in ("series_name", "series_code", "country_name", "country_code")] + [
    (f"yr{y}", "string") for y in range(2012, 2023)
]

RAW_TABLES_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        _profile("food_prices", _FOOD_COLUMNS),
        _profile("debt_indicators", _DEBT_COLUMNS),
        _profile("health_indicators", _HEALTH_COLUMNS),
    ]
)

CURRENCY_FIRST_SEEN_SQL = """
SELECT local_currency, min(row_id) AS first_row_id, count(*) AS rows FROM food_prices GROUP BY local_currency
"""

FOOD_DUPLICATE_ROWS_SQL = """
SELECT country, iso3, label, "Date", baseline_local, local_price, variation_local, local_currency, local_range,
       count(*) AS copies, min(row_id) AS first_row_id
FROM food_prices
GROUP BY ALL
HAVING count(*) > 1
"""

FOOD_LABEL_CATALOG_SQL = """
SELECT country, label, count(*) AS rows, min(row_id) AS first_row_id,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM food_prices WHERE country IS NOT NULL AND label IS NOT NULL
GROUP BY country, label
"""

COUNTRY_IDENTITY_CONFLICTS_SQL = """
WITH pairs AS (
  SELECT iso3, country, count(*) AS rows FROM food_prices
  WHERE iso3 IS NOT NULL AND country IS NOT NULL GROUP BY iso3, country
)
SELECT iso3, country, rows FROM pairs p
WHERE (SELECT count(*) FROM pairs q WHERE q.iso3 = p.iso3) > 1
   OR (SELECT count(*) FROM pairs q WHERE q.country = p.country) > 1
"""

COUNTRY_NAME_MISMATCH_SQL = """
WITH food AS (SELECT DISTINCT iso3 AS code, country AS food_name FROM food_prices
              WHERE iso3 IS NOT NULL AND country IS NOT NULL),
ind AS (
  SELECT DISTINCT country_code AS code, country_name AS indicator_name, 'debt' AS source FROM debt_indicators
  WHERE country_code IS NOT NULL AND country_name IS NOT NULL
  UNION
  SELECT DISTINCT country_code, country_name, 'health' FROM health_indicators
  WHERE country_code IS NOT NULL AND country_name IS NOT NULL
)
SELECT DISTINCT f.code, f.food_name, i.indicator_name, i.source
FROM food f JOIN ind i ON f.code = i.code WHERE f.food_name <> i.indicator_name
"""

AMBIGUOUS_SYMBOL_USAGE_SQL = """
SELECT u.symbol, u.countries, u.rows, s.code FROM (
  SELECT local_currency AS symbol, count(DISTINCT iso3) AS countries, count(*) AS rows
  FROM food_prices WHERE local_currency IS NOT NULL AND iso3 IS NOT NULL
  GROUP BY local_currency HAVING count(DISTINCT iso3) >= 2
) u LEFT JOIN currency_symbols s ON u.symbol = s.symbol
"""

_YEAR_CELLS = "\nUNION ALL\n".join(
    f"SELECT {y}::BIGINT AS yr, yr{y} AS cell FROM health_indicators" for y in range(2012, 2023)
)

HEALTH_SENTINEL_AUDIT_SQL = f"""
WITH cells AS ({_YEAR_CELLS}),
typed AS (
  SELECT yr, cell, regexp_full_match(cell, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') AS numeric FROM cells
)
SELECT yr AS "Year",
       count(*) FILTER (WHERE cell = '..') AS sentinel_cells,
       count(*) FILTER (WHERE cell IS NULL) AS null_cells,
       count(*) FILTER (WHERE numeric AND TRY_CAST(cell AS DOUBLE) = 0) AS zero_cells,
       count(*) FILTER (WHERE numeric AND TRY_CAST(cell AS DOUBLE) <> 0) AS numeric_cells,
       count(*) FILTER (WHERE cell IS NOT NULL AND cell <> '..' AND NOT numeric) AS other_cells
FROM typed GROUP BY yr
"""

FOOD_LATE_ARRIVALS_SQL = """
WITH dated AS (
  SELECT row_id, country, loaded_at,
         CASE WHEN regexp_full_match(substr("Date", 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(substr("Date", 1, 10) AS DATE) END AS obs_date
  FROM food_prices
)
SELECT * FROM (
  SELECT row_id, country, obs_date, loaded_at,
         CAST(floor((floor(epoch(loaded_at)) - epoch(CAST(obs_date AS TIMESTAMP))) / 86400) AS INTEGER) AS days_late
  FROM dated WHERE obs_date IS NOT NULL
) WHERE days_late > 90
"""

FOOD_PRICE_MONTHLY_SQL = """
SELECT country, substr("Date", 1, 7) AS month, count(*) AS rows,
       CAST(sum(CAST(local_price AS DECIMAL(28,6))) AS DOUBLE) / count(*) AS mean_price
FROM food_prices
WHERE country IS NOT NULL AND local_price IS NOT NULL AND regexp_matches("Date", '^[0-9]{4}-(0[1-9]|1[0-2])')
GROUP BY country, substr("Date", 1, 7)
"""
