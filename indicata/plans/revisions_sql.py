"""Reference SQL (DuckDB dialect) for the current state of observations."""

FOOD_LATEST_REVISION_SQL = """
SELECT row_id, country, iso3, label, "Date", baseline_local, local_price, variation_local, local_currency,
       local_range, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, label, "Date" ORDER BY loaded_at DESC, row_id DESC) AS rn
  FROM food_prices WHERE country IS NOT NULL AND label IS NOT NULL AND "Date" IS NOT NULL
) WHERE rn = 1
"""
