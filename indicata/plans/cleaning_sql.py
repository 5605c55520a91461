"""Reference SQL (DuckDB dialect) for the cleaning pipelines.

Each statement states what a pipeline returns over the stored tables,
registered as views under their table names; the tests compare the Spark
jobs with them.
"""

DEBT_COMPLETE_ROWS_SQL = """
SELECT * FROM debt_indicators
WHERE country_name IS NOT NULL AND country_code IS NOT NULL
  AND counterpart_area_name IS NOT NULL AND counterpart_area_code IS NOT NULL
  AND series_name IS NOT NULL AND series_code IS NOT NULL
  AND yr2020 IS NOT NULL AND yr2021 IS NOT NULL AND yr2022 IS NOT NULL
"""

DEBT_LONG_SQL = f"""
WITH kept AS ({DEBT_COMPLETE_ROWS_SQL}),
long AS (
  SELECT *, 2020::BIGINT AS yr, yr2020 AS amount FROM kept
  UNION ALL SELECT *, 2021::BIGINT, yr2021 FROM kept
  UNION ALL SELECT *, 2022::BIGINT, yr2022 FROM kept
)
SELECT country_name AS "Country Name",
       counterpart_area_name AS "Counterpart-Area Name",
       counterpart_area_code AS "Counterpart-Area Code",
       series_name AS "Series Name[External Debt]",
       series_code AS "Series Code[External Debt]",
       yr AS "Year",
       amount AS "Amount"
FROM long
WHERE amount <> 0
"""

DEBT_QUARANTINE_SQL = """
SELECT country_name, country_code, counterpart_area_name, counterpart_area_code, series_name, series_code,
       CAST((country_name IS NULL)::INT + (country_code IS NULL)::INT + (counterpart_area_name IS NULL)::INT
          + (counterpart_area_code IS NULL)::INT + (series_name IS NULL)::INT + (series_code IS NULL)::INT
          + (yr2020 IS NULL)::INT + (yr2021 IS NULL)::INT + (yr2022 IS NULL)::INT AS INTEGER) AS null_fields
FROM debt_indicators
WHERE country_name IS NULL OR country_code IS NULL OR counterpart_area_name IS NULL
   OR counterpart_area_code IS NULL OR series_name IS NULL OR series_code IS NULL
   OR yr2020 IS NULL OR yr2021 IS NULL OR yr2022 IS NULL
"""

HEALTH_REASON_SQL = """
CASE WHEN series_name = 'Prevalence of stunting, height for age (% of children under 5)' THEN 'excluded_series'
     WHEN series_name IS NULL OR series_code IS NULL OR country_name IS NULL OR country_code IS NULL
       OR yr2020 IS NULL OR yr2021 IS NULL OR yr2022 IS NULL THEN 'incomplete' END
"""

HEALTH_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT series_name, series_code, country_name, country_code, {HEALTH_REASON_SQL} AS reason
  FROM health_indicators
) WHERE reason IS NOT NULL
"""

HEALTH_LONG_SQL = f"""
WITH kept AS (SELECT * FROM health_indicators WHERE ({HEALTH_REASON_SQL}) IS NULL),
long AS (
  SELECT series_name, series_code, country_name, country_code, 2020::BIGINT AS yr, yr2020 AS txt FROM kept
  UNION ALL SELECT series_name, series_code, country_name, country_code, 2021::BIGINT, yr2021 FROM kept
  UNION ALL SELECT series_name, series_code, country_name, country_code, 2022::BIGINT, yr2022 FROM kept
),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                 THEN TRY_CAST(txt AS DOUBLE) END AS amount
  FROM long WHERE txt <> '..'
)
SELECT series_name AS "Series Name[Health & Nutrition]",
       series_code AS "Series Code[Health & Nutrition]",
       country_name AS "Country Name",
       country_code AS "Country Code",
       yr AS "Year",
       amount AS "Amount"
FROM parsed
WHERE amount IS NULL OR amount <> 0
"""

FOOD_REASON_SQL = """
CASE WHEN "Date" IS NULL THEN 'date_missing'
     WHEN contains("Date", '2023') OR contains("Date", '2024') THEN 'date_excluded'
     WHEN NOT regexp_full_match(substr("Date", 1, 4), '[0-9]{4}') THEN 'year_unreadable'
     WHEN country IS NULL OR iso3 IS NULL OR label IS NULL OR baseline_local IS NULL OR local_price IS NULL
       OR variation_local IS NULL OR local_currency IS NULL OR local_range IS NULL THEN 'incomplete' END
"""

FOOD_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT row_id, {FOOD_REASON_SQL} AS reason FROM food_prices) WHERE reason IS NOT NULL
"""

FOOD_USED_ROWS_SQL = f"""
SELECT *, CAST(substr("Date", 1, 4) AS BIGINT) AS "Year" FROM food_prices WHERE ({FOOD_REASON_SQL}) IS NULL
"""

FOOD_YEARLY_SQL = f"""
WITH used AS ({FOOD_USED_ROWS_SQL}),
stats AS (
  SELECT country, "Year", min(row_id) AS first_id,
         CAST(sum(CAST(local_price AS DECIMAL(28,6))) AS DOUBLE) / count(local_price) AS mean_price
  FROM used GROUP BY country, "Year"
)
SELECT u.country AS "Country Name", u.iso3, u.label, u.baseline_local, u.local_price, u.variation_local,
       u.local_currency, u.local_range, u."Year", round_even(s.mean_price * 100, 0) / 100 AS local_price_mean
FROM used u JOIN stats s ON u.row_id = s.first_id
"""

FOOD_YEARLY_BY_LABEL_SQL = f"""
WITH used AS ({FOOD_USED_ROWS_SQL}),
stats AS (
  SELECT country, label, "Year", min(row_id) AS first_id,
         CAST(sum(CAST(local_price AS DECIMAL(28,6))) AS DOUBLE) / count(local_price) AS mean_price
  FROM used GROUP BY ALL
)
SELECT u.country, u.iso3, u.label, u.baseline_local, u.local_price, u.variation_local,
       u.local_currency, u.local_range, u."Year", round_even(s.mean_price * 100, 0) / 100 AS local_price_mean
FROM used u JOIN stats s ON u.row_id = s.first_id
"""

FOOD_REVISION_EFFECT_SQL = f"""
WITH used AS (
  SELECT *, row_number() OVER (PARTITION BY country, label, "Date" ORDER BY loaded_at DESC, row_id DESC) = 1 AS is_current
  FROM ({FOOD_USED_ROWS_SQL})
)
SELECT country, "Year", count(*) AS rows_used, count(*) FILTER (is_current) AS rows_current,
       avg(local_price) AS mean_used, avg(local_price) FILTER (is_current) AS mean_current
FROM used GROUP BY country, "Year"
"""

STAGED_CLEANING_RUN_SQL = f"""
SELECT 'debt_long' AS stage, count(*) AS rows FROM ({DEBT_LONG_SQL})
UNION ALL SELECT 'health_long', count(*) FROM ({HEALTH_LONG_SQL})
UNION ALL SELECT 'food_yearly', count(*) FROM ({FOOD_YEARLY_SQL})
"""
