"""Reference SQL (DuckDB dialect) for the indicators by country code."""

from indicata.plans.cleaning_sql import DEBT_COMPLETE_ROWS_SQL, FOOD_USED_ROWS_SQL, HEALTH_LONG_SQL
from indicata.plans.currency_sql import CURRENCY_CODE_LOOKUP_SQL, RATES_FROM_SNAPSHOT_SQL

COUNTRY_YEAR_FACTS_SQL = f"""
WITH kept AS ({DEBT_COMPLETE_ROWS_SQL}),
debt AS (
  SELECT country_code, unnest([2020, 2021, 2022])::BIGINT AS yr, series_code, counterpart_area_code AS area_code,
         unnest([yr2020, yr2021, yr2022]) AS amount
  FROM kept
)
SELECT iso3 AS country_code, "Year", 'food' AS source, NULL::VARCHAR AS series_code, NULL::VARCHAR AS area_code,
       avg(local_price / rate) AS value
FROM ({FOOD_USED_ROWS_SQL}) f JOIN ({CURRENCY_CODE_LOOKUP_SQL}) c USING (row_id) JOIN ({RATES_FROM_SNAPSHOT_SQL}) r ON c.code = r.code
WHERE "Year" BETWEEN 2020 AND 2022 AND rate <> 0 GROUP BY ALL
UNION ALL
SELECT DISTINCT country_code, yr, 'debt', series_code, area_code, amount FROM debt WHERE amount <> 0
UNION ALL
SELECT DISTINCT "Country Code", "Year", 'health', "Series Code[Health & Nutrition]", NULL, "Amount"
FROM ({HEALTH_LONG_SQL}) WHERE "Amount" IS NOT NULL
"""

_YEARS = ", ".join(f"yr{y}" for y in range(2012, 2023))

HEALTH_SERIES_FILLED_SQL = f"""
WITH given AS (
  SELECT DISTINCT * FROM health_indicators
  WHERE series_name <> 'Prevalence of stunting, height for age (% of children under 5)'
    AND series_code IS NOT NULL AND country_name IS NOT NULL AND country_code IS NOT NULL
),
cells AS (
  SELECT row_number() OVER () AS id, * EXCLUDE ({_YEARS}), range(2012, 2023) AS years, [{_YEARS}] AS texts FROM given
),
long AS (SELECT * EXCLUDE (years, texts), unnest(years)::BIGINT AS yr, unnest(texts) AS txt FROM cells),
parsed AS (
  SELECT *, CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN nullif(TRY_CAST(txt AS DOUBLE), 0) END AS v
  FROM long
),
near AS (
  SELECT *, last_value(CASE WHEN v IS NOT NULL THEN yr END IGNORE NULLS) OVER w AS y0, last_value(v IGNORE NULLS) OVER w AS v0,
         first_value(CASE WHEN v IS NOT NULL THEN yr END IGNORE NULLS) OVER n AS y1, first_value(v IGNORE NULLS) OVER n AS v1
  FROM parsed
  WINDOW w AS (PARTITION BY id ORDER BY yr), n AS (PARTITION BY id ORDER BY yr ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT series_name, series_code, country_name, country_code, yr AS "Year",
       coalesce(v, v0 + (v1 - v0) / (y1 - y0) * (yr - y0)) AS "Amount", v IS NULL AS filled
FROM near WHERE y0 IS NOT NULL AND y1 IS NOT NULL
"""

_PLACED_SQL = f"""
SELECT country_code, source, series_code, area_code,
       (rank() OVER (PARTITION BY source, series_code, area_code ORDER BY value) - 1
        + (count(*) OVER (PARTITION BY source, series_code, area_code, value) - 1) / 2)
       / nullif(count(*) OVER (PARTITION BY source, series_code, area_code) - 1, 0) AS position
FROM (
  SELECT country_code, source, series_code, area_code, arg_max(value, "Year") AS value
  FROM (SELECT country_code, source, series_code, area_code, "Year", avg(value) AS value FROM ({COUNTRY_YEAR_FACTS_SQL}) GROUP BY ALL)
  GROUP BY ALL
)
"""

COUNTRY_PEERS_SQL = f"""
WITH placed AS ({_PLACED_SQL}),
pairs AS (
  SELECT a.country_code, b.country_code AS peer_code, count(*) AS shared, round(avg(abs(a.position - b.position)), 9) AS distance
  FROM placed a JOIN placed b ON a.source = b.source AND a.series_code IS NOT DISTINCT FROM b.series_code
    AND a.area_code IS NOT DISTINCT FROM b.area_code AND a.country_code <> b.country_code
  WHERE a.position IS NOT NULL GROUP BY ALL HAVING count(*) >= 3
)
SELECT country_code, row_number() OVER (PARTITION BY country_code ORDER BY distance, shared DESC, peer_code)::INTEGER AS rank,
       peer_code, shared, distance
FROM pairs QUALIFY rank <= 5
"""
