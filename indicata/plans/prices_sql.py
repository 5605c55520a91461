"""Reference SQL (DuckDB dialect) for monthly prices and their index."""

from indicata.plans.currency_sql import FOOD_PRICES_USD_ASOF_SQL

MONTHLY_PRICES_SQL = """
SELECT iso3, label, substr("Date", 1, 7) AS month, avg(price) AS price
FROM (
  SELECT iso3, label, "Date", local_price AS price FROM food_prices
  WHERE iso3 IS NOT NULL AND label IS NOT NULL AND local_price > 0
    AND regexp_matches("Date", '^[0-9]{4}-(0[1-9]|1[0-2])')
  QUALIFY row_number() OVER (PARTITION BY iso3, label, "Date" ORDER BY loaded_at DESC, row_id DESC) = 1
) GROUP BY ALL
"""

# Every product is listed in every month here, so that carried prices are
# explicit rows.
FOOD_PRICE_INDEX_SQL = f"""
WITH prices AS ({MONTHLY_PRICES_SQL}),
months AS (
  SELECT iso3, unnest(generate_series(min(month || '-01')::DATE, max(month || '-01')::DATE, INTERVAL 1 MONTH)) AS day
  FROM prices GROUP BY iso3
),
carried AS (
  SELECT m.iso3, m.day, l.label, p.price IS NOT NULL AS has_rows,
         last_value(p.price IGNORE NULLS) OVER (PARTITION BY m.iso3, l.label ORDER BY m.day) AS price
  FROM months m JOIN (SELECT DISTINCT iso3, label FROM prices) l ON m.iso3 = l.iso3
  LEFT JOIN prices p ON p.iso3 = m.iso3 AND p.label = l.label AND p.month = strftime(m.day, '%Y-%m')
),
ratios AS (
  SELECT *, price / lag(price) OVER (PARTITION BY iso3, label ORDER BY day) AS ratio FROM carried
),
steps AS (
  SELECT iso3, day, count_if(has_rows)::BIGINT AS labels, coalesce(avg(ln(ratio)), 0) AS step FROM ratios GROUP BY iso3, day
)
SELECT iso3, strftime(day, '%Y-%m') AS month, labels,
       100 * exp(sum(step) OVER (PARTITION BY iso3 ORDER BY day)) AS price_index
FROM steps
"""

FOOD_PRICE_ANOMALIES_SQL = f"""
WITH growth AS (
  SELECT a.iso3, a.month, a.price_index / b.price_index AS growth
  FROM ({FOOD_PRICE_INDEX_SQL}) a JOIN ({FOOD_PRICE_INDEX_SQL}) b
    ON a.iso3 = b.iso3 AND (a.month || '-01')::DATE = (b.month || '-01')::DATE + INTERVAL 3 MONTH
)
SELECT g.iso3, g.month, g.growth, count(*) AS years, avg(e.growth) AS usual_growth,
       CASE WHEN stddev_samp(e.growth) >= 1e-9 THEN (g.growth - avg(e.growth)) / stddev_samp(e.growth) END AS score
FROM growth g JOIN growth e ON e.iso3 = g.iso3 AND e.month < g.month AND substr(e.month, 6) = substr(g.month, 6)
GROUP BY g.iso3, g.month, g.growth HAVING count(*) >= 3
"""

COMMODITY_PRICE_COMPARISON_SQL = f"""
WITH current AS (
  SELECT f.*, u.local_price_usd AS usd, year(u.obs_date) AS yr, string_split(label, ' - ') AS parts
  FROM food_prices f JOIN ({FOOD_PRICES_USD_ASOF_SQL}) u ON f.row_id = u.row_id
  WHERE iso3 IS NOT NULL AND label IS NOT NULL AND u.local_price_usd > 0
  QUALIFY row_number() OVER (PARTITION BY iso3, label, "Date" ORDER BY loaded_at DESC, f.row_id DESC) = 1
),
said AS (
  SELECT *, array_to_string(parts[3:], ' - ') AS place, string_split(substr(place, instr(place, ', ') + 2), ' (')[1] AS unit
  FROM current WHERE len(parts) >= 3 AND contains(array_to_string(parts[3:], ' - '), ', ')
),
sized AS (
  SELECT *, regexp_extract(unit, '^(?:([0-9]+) )?(kg|g|L)(?: bag)?$', ['number', 'name']) AS u FROM said
  WHERE regexp_full_match(unit, '(?:([0-9]+) )?(kg|g|L)(?: bag)?')
),
costs AS (
  SELECT parts[1] AS commodity, parts[2] AS market_type, CASE WHEN u.name = 'L' THEN 'L' ELSE 'kg' END AS measure, iso3,
         yr AS "Year", count(*) AS prices,
         median(usd / (CASE WHEN u.number = '' THEN 1 ELSE u.number::DOUBLE END / CASE WHEN u.name = 'g' THEN 1000 ELSE 1 END)) AS price_usd
  FROM sized WHERE u.number = '' OR u.number::DOUBLE > 0 GROUP BY ALL
)
SELECT *, median(price_usd) OVER (PARTITION BY commodity, market_type, measure, "Year") AS typical_usd FROM costs
"""
