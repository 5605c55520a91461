"""Reference SQL (DuckDB dialect) for the single-operator jobs in
:mod:`indicata.operator_jobs`."""

from indicata.plans.cleaning_sql import DEBT_COMPLETE_ROWS_SQL, DEBT_LONG_SQL, FOOD_USED_ROWS_SQL, FOOD_YEARLY_SQL
from indicata.plans.currency_sql import CURRENCY_CODE_LOOKUP_SQL, RATES_FROM_SNAPSHOT_SQL
from indicata.plans.panel_sql import CONVERT_FOOD_YEARLY_SQL, PANEL_LOCAL_SQL, PANEL_USD_SQL

# Staged CSV read back with inferred types: years come back as integers.
CSV_SINK_SQL = f'SELECT * REPLACE (CAST("Year" AS INTEGER) AS "Year") FROM ({FOOD_YEARLY_SQL})'
CSV_SINK_SINGLE_SQL = CSV_SINK_SQL
CSV_SCAN_STAGED_SQL = f'SELECT * REPLACE (CAST("Year" AS INTEGER) AS "Year") FROM ({DEBT_LONG_SQL})'

_DEBT_KEPT_COLUMNS = """country_name, country_code, counterpart_area_name, counterpart_area_code,
       series_name, series_code, yr2020, yr2021, yr2022"""

SELECT_COLUMNS_SQL = f"SELECT {_DEBT_KEPT_COLUMNS} FROM debt_indicators"

DROP_COLUMNS_SQL = "SELECT * EXCLUDE (\"Date\") FROM food_prices"

DROP_COLUMNS_MATCHING_SQL = """
SELECT series_name, series_code, country_name, country_code, yr2020, yr2021, yr2022 FROM health_indicators
"""

RENAME_COLUMNS_SQL = """
SELECT country_name AS "Country Name", country_code AS "Debt Country Code",
       counterpart_area_name AS "Counterpart-Area Name", counterpart_area_code AS "Counterpart-Area Code",
       series_name AS "Series Name[External Debt]", series_code AS "Series Code[External Debt]",
       yr2016, yr2017, yr2018, yr2019, yr2020, yr2021, yr2022, yr2023
FROM debt_indicators
"""

RENAME_IGNORE_CASE_SQL = f"""
SELECT "Country Name" AS "Country", iso3, label, baseline_local, local_price, variation_local, local_currency,
       local_range, "Year", local_price_mean
FROM ({FOOD_YEARLY_SQL})
"""

DERIVE_COLUMNS_SQL = "SELECT *, substr(\"Date\", 1, 4) AS \"Year\" FROM food_prices"

DROP_INCOMPLETE_ROWS_SQL = f"SELECT {_DEBT_KEPT_COLUMNS} FROM ({DEBT_COMPLETE_ROWS_SQL})"

_DEBT_UNPIVOT_SQL = f"""
WITH kept AS ({DROP_INCOMPLETE_ROWS_SQL})
SELECT country_name, country_code, counterpart_area_name, counterpart_area_code, series_name, series_code,
       'yr2020' AS "Year", yr2020 AS v FROM kept
UNION ALL SELECT country_name, country_code, counterpart_area_name, counterpart_area_code, series_name, series_code,
       'yr2021', yr2021 FROM kept
UNION ALL SELECT country_name, country_code, counterpart_area_name, counterpart_area_code, series_name, series_code,
       'yr2022', yr2022 FROM kept
"""

FILTER_NONZERO_SQL = f"""
SELECT * EXCLUDE (v), v AS "Amount" FROM ({_DEBT_UNPIVOT_SQL}) WHERE v IS NULL OR v <> 0
"""

UNPIVOT_REST_SQL = f"SELECT * EXCLUDE (v), v AS \"Value\" FROM ({_DEBT_UNPIVOT_SQL})"

EXCLUDE_VALUE_SQL = """
SELECT * FROM health_indicators
WHERE series_name IS DISTINCT FROM 'Prevalence of stunting, height for age (% of children under 5)'
"""

EXCLUDE_PATTERN_SQL = "SELECT * FROM food_prices WHERE NOT regexp_matches(\"Date\", '2023|2024')"

EXCLUDE_SUBSTRINGS_SQL = """
SELECT * FROM food_prices WHERE NOT contains("Date", '2023') AND NOT contains("Date", '2024')
"""

DROP_SENTINEL_ROWS_SQL = """
SELECT * FROM health_indicators h
WHERE NOT list_contains([h.series_name, h.series_code, h.country_name, h.country_code, h.yr2012, h.yr2013,
                         h.yr2014, h.yr2015, h.yr2016, h.yr2017, h.yr2018, h.yr2019, h.yr2020, h.yr2021,
                         h.yr2022], '..')
"""

UNPIVOT_LISTED_SQL = """
SELECT series_name, series_code, country_name, country_code, 'yr2020' AS "Year", yr2020 AS "Value"
FROM health_indicators
UNION ALL SELECT series_name, series_code, country_name, country_code, 'yr2021', yr2021 FROM health_indicators
UNION ALL SELECT series_name, series_code, country_name, country_code, 'yr2022', yr2022 FROM health_indicators
"""

_STACK_SQL = f"""
WITH kept AS ({DROP_INCOMPLETE_ROWS_SQL})
SELECT *, '2020' AS "Year", yr2020 AS "Value" FROM kept
UNION ALL SELECT *, '2021', yr2021 FROM kept
UNION ALL SELECT *, '2022', yr2022 FROM kept
"""

GROUP_MEAN_SQL = f"""
SELECT country, "Year", CAST(sum(CAST(local_price AS DECIMAL(28,6))) AS DOUBLE) / count(local_price)
       AS local_price_mean
FROM ({FOOD_USED_ROWS_SQL}) GROUP BY country, "Year"
"""

JOIN_PANEL_SQL = PANEL_LOCAL_SQL

JOIN_WITH_SUFFIXES_SQL = f"""
SELECT "Year", "Country Name", iso3, label, baseline_local, local_price, variation_local, local_currency,
       local_range, local_price_mean, "Series Name[Health & Nutrition]", "Series Code[Health & Nutrition]",
       "Country Code", "Value[HEALTH]" AS "Amount_x", "Counterpart-Area Name", "Counterpart-Area Code",
       "Series Name[External Debt]", "Series Code[External Debt]", "Value[DEBT]" AS "Amount_y"
FROM ({PANEL_LOCAL_SQL})
"""

LOOKUP_CURRENCY_CODE_SQL = """
SELECT f.row_id, f.country, f.local_currency, s.code AS symbol_code
FROM food_prices f LEFT JOIN currency_symbols s ON f.local_currency = s.symbol
"""

LOOKUP_RATE_SQL = f"""
SELECT c.row_id, c.code, r.rate FROM ({CURRENCY_CODE_LOOKUP_SQL}) c
LEFT JOIN ({RATES_FROM_SNAPSHOT_SQL}) r ON c.code = r.code
"""

CONVERT_CURRENCY_SQL = CONVERT_FOOD_YEARLY_SQL

DEDUP_BY_KEY_SQL = f"""
SELECT u.* FROM ({FOOD_USED_ROWS_SQL}) u
JOIN (SELECT min(row_id) AS row_id FROM ({FOOD_USED_ROWS_SQL}) GROUP BY country, "Year") f ON u.row_id = f.row_id
"""

JOIN_GROUP_STAT_SQL = f"""
SELECT u.country, u."Year", u.row_id, u.local_price, g.local_price_mean
FROM ({DEDUP_BY_KEY_SQL}) u JOIN ({GROUP_MEAN_SQL}) g ON u.country = g.country AND u."Year" = g."Year"
"""

DISTINCT_ROWS_SQL = f"SELECT DISTINCT \"Country Name\", label, local_price, \"Year\" FROM ({PANEL_USD_SQL})"

DISTINCT_VALUES_SQL = f"SELECT DISTINCT local_currency FROM ({PANEL_USD_SQL})"

_FOOD_TYPES = [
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

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT CAST({i} AS INTEGER) AS position, '{name}' AS column_name, '{kind}' AS data_type,
       count("{name}") AS non_null, count(*) AS rows FROM food_prices"""
    for i, (name, kind) in enumerate(_FOOD_TYPES)
)

SORT_ROWS_SQL = FOOD_YEARLY_SQL

FIRST_ROWS_SQL = f"""
SELECT * FROM ({FOOD_YEARLY_SQL}) ORDER BY "Country Name" NULLS LAST, "Year" NULLS LAST LIMIT 5
"""

YEAR_PREFIX_SQL = "SELECT row_id, \"Date\", substr(\"Date\", 1, 4) AS \"Year\" FROM food_prices"

_HEALTH_CELLS_SQL = "\nUNION ALL\n".join(
    f"SELECT series_code, country_code, 'yr{y}' AS \"column\", yr{y} AS cell FROM health_indicators"
    for y in range(2012, 2023)
)

EXTRACT_DIGITS_SQL = f"""
SELECT series_code, country_code, "column", regexp_extract("column", '[0-9]+') AS "Year" FROM ({_HEALTH_CELLS_SQL})
"""

CAST_STRICT_SQL = f"""
SELECT series_code, country_code, "column", CAST(regexp_extract("column", '[0-9]+') AS BIGINT) AS "Year"
FROM ({_HEALTH_CELLS_SQL})
"""

CAST_OR_NULL_SQL = f"""
SELECT series_code, country_code, "column", cell,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST(cell AS DOUBLE) END
         AS value
FROM ({_HEALTH_CELLS_SQL})
"""

ROUND_HALF_EVEN_SQL = f"""
SELECT country, "Year", round_even(local_price_mean * 100, 0) / 100 AS local_price_mean FROM ({GROUP_MEAN_SQL})
"""

# Half-up rounding applies to the shortest decimal text of the double, as
# Spark's round does.
ROUND_HALF_UP_SQL = f"""
SELECT country, "Year",
       CAST(round(CAST(CAST(local_price_mean AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS local_price_mean
FROM ({GROUP_MEAN_SQL})
"""

PICK_BY_KEY_SQL = f"""
SELECT country_name, counterpart_area_code, series_code, "Year",
       CASE "Year" WHEN '2020' THEN yr2020 WHEN '2021' THEN yr2021 WHEN '2022' THEN yr2022 END AS "Value"
FROM ({_STACK_SQL})
"""

STACK_YEARS_SQL = _STACK_SQL

OVERRIDE_WHERE_SQL = f"""
SELECT *, CASE WHEN country = 'China' THEN 'CNY' ELSE symbol_code END AS code FROM ({LOOKUP_CURRENCY_CODE_SQL})
"""

DIVIDE_BY_RATE_SQL = f"""
SELECT c.row_id, c.code, r.rate, CASE WHEN r.rate <> 0 THEN f.local_price / r.rate END AS local_price_usd
FROM ({CURRENCY_CODE_LOOKUP_SQL}) c JOIN food_prices f ON c.row_id = f.row_id
LEFT JOIN ({RATES_FROM_SNAPSHOT_SQL}) r ON c.code = r.code
"""

# Job name -> reference SQL for the operator jobs that have one.
OPERATOR_SQL = {
    "csv_sink": CSV_SINK_SQL,
    "csv_sink_single": CSV_SINK_SINGLE_SQL,
    "csv_scan_staged": CSV_SCAN_STAGED_SQL,
    "select_columns": SELECT_COLUMNS_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "drop_columns_matching": DROP_COLUMNS_MATCHING_SQL,
    "rename_columns": RENAME_COLUMNS_SQL,
    "rename_ignore_case": RENAME_IGNORE_CASE_SQL,
    "derive_columns": DERIVE_COLUMNS_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_ROWS_SQL,
    "filter_nonzero": FILTER_NONZERO_SQL,
    "exclude_value": EXCLUDE_VALUE_SQL,
    "exclude_pattern": EXCLUDE_PATTERN_SQL,
    "exclude_substrings": EXCLUDE_SUBSTRINGS_SQL,
    "drop_sentinel_rows": DROP_SENTINEL_ROWS_SQL,
    "unpivot_rest": UNPIVOT_REST_SQL,
    "unpivot_listed": UNPIVOT_LISTED_SQL,
    "stack_years": STACK_YEARS_SQL,
    "group_mean": GROUP_MEAN_SQL,
    "join_group_stat": JOIN_GROUP_STAT_SQL,
    "join_panel": JOIN_PANEL_SQL,
    "join_with_suffixes": JOIN_WITH_SUFFIXES_SQL,
    "lookup_currency_code": LOOKUP_CURRENCY_CODE_SQL,
    "lookup_rate": LOOKUP_RATE_SQL,
    "convert_currency": CONVERT_CURRENCY_SQL,
    "dedup_by_key": DEDUP_BY_KEY_SQL,
    "distinct_rows": DISTINCT_ROWS_SQL,
    "distinct_values": DISTINCT_VALUES_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "sort_rows": SORT_ROWS_SQL,
    "first_rows": FIRST_ROWS_SQL,
    "year_prefix": YEAR_PREFIX_SQL,
    "extract_digits": EXTRACT_DIGITS_SQL,
    "cast_strict": CAST_STRICT_SQL,
    "cast_or_null": CAST_OR_NULL_SQL,
    "round_half_even": ROUND_HALF_EVEN_SQL,
    "round_half_up": ROUND_HALF_UP_SQL,
    "pick_by_key": PICK_BY_KEY_SQL,
    "override_where": OVERRIDE_WHERE_SQL,
    "divide_by_rate": DIVIDE_BY_RATE_SQL,
}
