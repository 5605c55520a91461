"""Reference SQL (DuckDB dialect) for the panel and its reports."""

from indicata.plans.cleaning_sql import DEBT_LONG_SQL, FOOD_YEARLY_SQL, HEALTH_LONG_SQL
from indicata.plans.currency_sql import RATES_FROM_SNAPSHOT_SQL

CONVERT_FOOD_YEARLY_SQL = f"""
WITH fy AS ({FOOD_YEARLY_SQL}),
rates AS ({RATES_FROM_SNAPSHOT_SQL}),
coded AS (
  SELECT fy.*, coalesce(o.code, s.code) AS code
  FROM fy LEFT JOIN currency_symbols s ON fy.local_currency = s.symbol
          LEFT JOIN currency_overrides o ON fy."Country Name" = o.country
)
SELECT c."Country Name", c.iso3, c.label,
       CASE WHEN r.rate <> 0 THEN c.baseline_local / r.rate END AS baseline_local,
       CASE WHEN r.rate <> 0 THEN c.local_price / r.rate END AS local_price,
       c.variation_local, c.local_currency, c.local_range, c."Year",
       CASE WHEN r.rate <> 0 THEN c.local_price_mean / r.rate END AS local_price_mean,
       c.code
FROM coded c LEFT JOIN rates r ON c.code = r.code
"""

FOOD_YEARLY_USD_SQL = f"""
SELECT "Country Name", iso3, label, baseline_local, local_price, variation_local, code AS local_currency,
       local_range, "Year", local_price_mean, local_price_mean AS mean_usd
FROM ({CONVERT_FOOD_YEARLY_SQL})
"""

PANEL_LOCAL_SQL = f"""
WITH fy AS ({FOOD_YEARLY_SQL}), hl AS ({HEALTH_LONG_SQL}), dl AS ({DEBT_LONG_SQL})
SELECT fy."Year", fy."Country Name", fy.iso3, fy.label, fy.baseline_local, fy.local_price, fy.variation_local,
       fy.local_currency, fy.local_range, fy.local_price_mean,
       hl."Series Name[Health & Nutrition]", hl."Series Code[Health & Nutrition]", hl."Country Code",
       hl."Amount" AS "Value[HEALTH]",
       dl."Counterpart-Area Name", dl."Counterpart-Area Code", dl."Series Name[External Debt]",
       dl."Series Code[External Debt]", dl."Amount" AS "Value[DEBT]"
FROM fy JOIN hl ON fy."Year" = hl."Year" AND fy."Country Name" = hl."Country Name"
        JOIN dl ON fy."Year" = dl."Year" AND fy."Country Name" = dl."Country Name"
"""

PANEL_USD_SQL = f"""
WITH fy AS ({CONVERT_FOOD_YEARLY_SQL}), hl AS ({HEALTH_LONG_SQL}), dl AS ({DEBT_LONG_SQL})
SELECT fy."Country Name", fy.iso3, fy.label, fy.baseline_local, fy.local_price, fy.variation_local,
       fy.code AS local_currency, fy.local_range, fy."Year", fy.local_price_mean,
       hl."Series Name[Health & Nutrition]", hl."Series Code[Health & Nutrition]", hl."Amount" AS "Value[HEALTH]",
       dl."Counterpart-Area Name", dl."Counterpart-Area Code", dl."Series Name[External Debt]",
       dl."Series Code[External Debt]", dl."Amount" AS "Value[DEBT]"
FROM fy JOIN hl ON fy."Year" = hl."Year" AND fy."Country Name" = hl."Country Name"
        JOIN dl ON fy."Year" = dl."Year" AND fy."Country Name" = dl."Country Name"
WHERE NOT coalesce(list_contains([fy."Country Name", fy.iso3, fy.label, fy.local_currency, fy.local_range,
        hl."Series Name[Health & Nutrition]", hl."Series Code[Health & Nutrition]",
        dl."Counterpart-Area Name", dl."Counterpart-Area Code", dl."Series Name[External Debt]",
        dl."Series Code[External Debt]"], '..'), false)
"""

PANEL_USD_PLAIN_SQL = f"""
SELECT "Country Name" AS country_name, iso3, label, baseline_local, local_price, variation_local, local_currency,
       local_range, "Year", local_price_mean, "Series Name[Health & Nutrition]" AS health_series_name,
       "Series Code[Health & Nutrition]" AS health_series_code, "Value[HEALTH]" AS health_value,
       "Counterpart-Area Name" AS counterpart_area_name, "Counterpart-Area Code" AS counterpart_area_code,
       "Series Name[External Debt]" AS debt_series_name, "Series Code[External Debt]" AS debt_series_code,
       "Value[DEBT]" AS debt_value
FROM ({PANEL_USD_SQL})
"""

FOOD_REPORT_SQL = f"""
SELECT DISTINCT "Country Name", label, local_price, "Year" FROM ({PANEL_USD_SQL})
ORDER BY "Country Name" NULLS LAST, "Year" NULLS LAST, label NULLS LAST, local_price NULLS LAST
LIMIT 5
"""

DEBT_REPORT_SQL = f"""
SELECT DISTINCT "Country Name", "Series Name[External Debt]", "Value[DEBT]", "Year" FROM ({PANEL_USD_SQL})
ORDER BY "Country Name" NULLS LAST, "Year" NULLS LAST, "Series Name[External Debt]" NULLS LAST,
         "Value[DEBT]" NULLS LAST
LIMIT 100
"""

PANEL_CURRENCY_AUDIT_SQL = f"""
SELECT local_currency, count(*) AS rows FROM ({PANEL_USD_SQL}) GROUP BY local_currency
"""

_PANEL_TYPES = [
    ("Country Name", "string"),
    ("iso3", "string"),
    ("label", "string"),
    ("baseline_local", "double"),
    ("local_price", "double"),
    ("variation_local", "double"),
    ("local_currency", "string"),
    ("local_range", "string"),
    ("Year", "bigint"),
    ("local_price_mean", "double"),
    ("Series Name[Health & Nutrition]", "string"),
    ("Series Code[Health & Nutrition]", "string"),
    ("Value[HEALTH]", "double"),
    ("Counterpart-Area Name", "string"),
    ("Counterpart-Area Code", "string"),
    ("Series Name[External Debt]", "string"),
    ("Series Code[External Debt]", "string"),
    ("Value[DEBT]", "double"),
]

PANEL_PROFILE_SQL = f"WITH p AS ({PANEL_USD_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{kind}' AS data_type,
       count("{name}") AS non_null, count(*) AS rows FROM p"""
    for i, (name, kind) in enumerate(_PANEL_TYPES)
)

PRICE_HEALTH_CORRELATION_SQL = f"""
WITH food AS (SELECT "Country Name", "Year", mean_usd FROM ({FOOD_YEARLY_USD_SQL}) WHERE mean_usd IS NOT NULL),
health AS (
  SELECT "Series Code[Health & Nutrition]" AS series_code, "Year", "Country Name", avg("Amount") AS health
  FROM ({HEALTH_LONG_SQL}) WHERE "Amount" IS NOT NULL
  GROUP BY 1, 2, 3
),
pairs AS (SELECT h.series_code, h."Year", f.mean_usd, h.health FROM health h
          JOIN food f ON f."Country Name" = h."Country Name" AND f."Year" = h."Year")
SELECT series_code, "Year", count(*) AS countries,
       CASE WHEN count(*) >= 3 AND var_pop(mean_usd) > 0 AND var_pop(health) > 0 THEN corr(mean_usd, health) END
         AS correlation
FROM pairs GROUP BY series_code, "Year"
"""

PANEL_COVERAGE_SQL = f"""
WITH f AS (SELECT "Country Name", "Year", count(*) AS food_rows FROM ({FOOD_YEARLY_SQL}) GROUP BY 1, 2),
h AS (SELECT "Country Name", "Year", count(*) AS health_rows FROM ({HEALTH_LONG_SQL}) GROUP BY 1, 2),
d AS (SELECT "Country Name", "Year", count(*) AS debt_rows FROM ({DEBT_LONG_SQL}) GROUP BY 1, 2),
keys AS (SELECT "Country Name", "Year" FROM f UNION SELECT "Country Name", "Year" FROM h
         UNION SELECT "Country Name", "Year" FROM d)
SELECT k."Country Name", k."Year", coalesce(f.food_rows, 0) AS food_rows, coalesce(h.health_rows, 0) AS health_rows,
       coalesce(d.debt_rows, 0) AS debt_rows,
       coalesce(f.food_rows, 0) * coalesce(h.health_rows, 0) * coalesce(d.debt_rows, 0) AS panel_rows,
       coalesce(f.food_rows, 0) * coalesce(h.health_rows, 0) * coalesce(d.debt_rows, 0) > 0 AS in_panel
FROM keys k
LEFT JOIN f ON f."Country Name" = k."Country Name" AND f."Year" = k."Year"
LEFT JOIN h ON h."Country Name" = k."Country Name" AND h."Year" = k."Year"
LEFT JOIN d ON d."Country Name" = k."Country Name" AND d."Year" = k."Year"
"""
