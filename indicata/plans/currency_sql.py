"""Reference SQL (DuckDB dialect) for the rate and currency jobs."""

from indicata.plans.cleaning_sql import FOOD_USED_ROWS_SQL

PARSED_SNAPSHOTS_SQL = """
SELECT snapshot_id, fetched_at,
       CAST(floor(epoch(fetched_at) / 86400) AS INTEGER) AS fetched_unix_day,
       json_valid(body) AND json_extract_string(body, '$.result') = 'success'
         AND json_type(body, '$.conversion_rates') = 'OBJECT' AS successful,
       CASE WHEN json_valid(body) THEN json_extract_string(body, '$."error-type"') END AS error_type,
       CASE WHEN json_valid(body) AND json_type(body, '$.conversion_rates') = 'OBJECT'
            THEN CAST(json_extract(body, '$.conversion_rates') AS MAP(VARCHAR, DOUBLE)) END AS rates
FROM fx_snapshots
"""

RATES_HISTORY_SQL = f"""
SELECT snapshot_id, fetched_at, unnest(map_keys(rates)) AS code, unnest(map_values(rates)) AS rate
FROM ({PARSED_SNAPSHOTS_SQL}) WHERE successful
"""

LATEST_SNAPSHOT_SQL = f"""
SELECT snapshot_id, rates FROM ({PARSED_SNAPSHOTS_SQL}) WHERE successful
ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1
"""

RATES_FROM_SNAPSHOT_SQL = f"""
SELECT unnest(map_keys(rates)) AS code, unnest(map_values(rates)) AS rate, snapshot_id FROM ({LATEST_SNAPSHOT_SQL})
"""

MISSING_RATE_CODES_SQL = f"""
SELECT DISTINCT code FROM currency_symbols
EXCEPT
SELECT code FROM ({RATES_FROM_SNAPSHOT_SQL}) WHERE rate IS NOT NULL
"""

SNAPSHOT_FAILURES_SQL = f"""
SELECT snapshot_id, fetched_at, error_type FROM ({PARSED_SNAPSHOTS_SQL}) WHERE NOT successful
"""

CURRENCY_CODE_LOOKUP_SQL = """
SELECT f.row_id, f.country, f.local_currency, s.code AS symbol_code, coalesce(o.code, s.code) AS code
FROM food_prices f
LEFT JOIN currency_symbols s ON f.local_currency = s.symbol
LEFT JOIN currency_overrides o ON f.country = o.country
"""

PRESENT_RATES_SQL = f"""
SELECT * FROM (
  SELECT snapshot_id, fetched_at, fetched_unix_day, unnest(map_keys(rates)) AS code, unnest(map_values(rates)) AS rate
  FROM ({PARSED_SNAPSHOTS_SQL}) WHERE successful
) WHERE rate IS NOT NULL
"""

# One rate per code and UTC day: the last snapshot of that day.
DAILY_RATE_CHANGES_SQL = f"""
SELECT code, DATE '1970-01-01' + fetched_unix_day AS day,
       arg_max(rate, (fetched_at, snapshot_id)) AS rate,
       arg_max(snapshot_id, (fetched_at, snapshot_id)) AS snapshot_id
FROM ({PRESENT_RATES_SQL}) GROUP BY code, fetched_unix_day
"""

RATE_CALENDAR_SQL = f"""
WITH changes AS ({DAILY_RATE_CHANGES_SQL}),
bounds AS (
  SELECT max(DATE '1970-01-01' + fetched_unix_day) AS last_day FROM ({PARSED_SNAPSHOTS_SQL}) WHERE successful
),
days AS (
  SELECT c.code, CAST(unnest(generate_series(min(c.day), any_value(b.last_day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM changes c, bounds b GROUP BY c.code
)
SELECT d.day, d.code, c.rate, c.snapshot_id
FROM days d ASOF JOIN changes c ON d.code = c.code AND d.day >= c.day
"""

RATE_CODE_CHANGES_SQL = f"""
WITH snaps AS (
  SELECT snapshot_id,
         lag(snapshot_id) OVER (ORDER BY fetched_at, snapshot_id) AS previous_snapshot_id
  FROM ({PARSED_SNAPSHOTS_SQL}) WHERE successful
),
present AS (SELECT snapshot_id, code FROM ({PRESENT_RATES_SQL})),
now AS (SELECT s.snapshot_id, s.previous_snapshot_id, p.code FROM snaps s JOIN present p USING (snapshot_id)
        WHERE s.previous_snapshot_id IS NOT NULL),
before AS (SELECT s.snapshot_id, s.previous_snapshot_id, p.code FROM snaps s
           JOIN present p ON p.snapshot_id = s.previous_snapshot_id)
SELECT *, 'added' AS change FROM (SELECT * FROM now EXCEPT SELECT * FROM before)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT * FROM before EXCEPT SELECT * FROM now)
"""

FOOD_PRICES_USD_ASOF_SQL = f"""
WITH dated AS (
  SELECT f.row_id, f.local_price,
         CASE WHEN regexp_full_match(substr(f."Date", 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN TRY_CAST(substr(f."Date", 1, 10) AS DATE) END AS obs_date,
         coalesce(o.code, s.code) AS code
  FROM food_prices f
  LEFT JOIN currency_symbols s ON f.local_currency = s.symbol
  LEFT JOIN currency_overrides o ON f.country = o.country
),
changes AS ({DAILY_RATE_CHANGES_SQL})
SELECT d.row_id, d.obs_date, d.code, c.snapshot_id, c.rate,
       CASE WHEN c.rate <> 0 THEN d.local_price / c.rate END AS local_price_usd
FROM (SELECT * FROM dated WHERE obs_date IS NOT NULL) d
ASOF LEFT JOIN changes c ON d.code = c.code AND d.obs_date >= c.day
"""

FOOD_YEARLY_USD_ASOF_SQL = f"""
WITH converted AS ({FOOD_PRICES_USD_ASOF_SQL})
SELECT f.country, CAST(year(c.obs_date) AS BIGINT) AS "Year", count(*) AS rows, avg(c.local_price_usd) AS mean_usd
FROM converted c JOIN food_prices f ON c.row_id = f.row_id
WHERE c.local_price_usd IS NOT NULL AND f.country IS NOT NULL
GROUP BY f.country, year(c.obs_date)
"""

FOOD_PRICE_YOY_SQL = f"""
SELECT country, "Year", mean_usd,
       lag("Year") OVER w AS previous_year,
       lag(mean_usd) OVER w AS previous_mean_usd,
       CASE WHEN lag(mean_usd) OVER w <> 0
            THEN (mean_usd - lag(mean_usd) OVER w) / lag(mean_usd) OVER w * 100.0 END AS change_pct
FROM ({FOOD_YEARLY_USD_ASOF_SQL})
WINDOW w AS (PARTITION BY country ORDER BY "Year")
"""

OLD_RATES_SQL = RATES_FROM_SNAPSHOT_SQL.replace(
    "FROM fx_snapshots", "FROM fx_snapshots WHERE fetched_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'"
)

RELEASE_PRICE_CHANGES_SQL = f"""
WITH rows AS (
  SELECT f.country, f."Year", f.local_price / o.rate AS old_usd, f.local_price / n.rate AS usd,
         f.loaded_at < TIMESTAMPTZ '2023-01-01 00:00:00+00' AS was_there
  FROM ({FOOD_USED_ROWS_SQL}) f JOIN ({CURRENCY_CODE_LOOKUP_SQL}) c USING (row_id)
  JOIN ({RATES_FROM_SNAPSHOT_SQL}) n ON c.code = n.code JOIN ({OLD_RATES_SQL}) o ON c.code = o.code
  WHERE n.rate <> 0 AND o.rate <> 0
)
SELECT country, "Year", count(*) FILTER (was_there) AS rows_before, count(*) AS rows_now,
       avg(old_usd) FILTER (was_there) AS usd_before, avg(old_usd) AS usd_new_rows, avg(usd) AS usd_now
FROM rows GROUP BY country, "Year"
"""
