-- Reference result of panel_series_coverage, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, indicator_type, count(*) AS rows, min(year) AS first_year, max(year) AS last_year,
       max(year) - min(year) + 1 - count(*) AS missing_years,
       count(value_usd) AS usd_rows, count(value_rebased) AS rebased_rows
FROM panel GROUP BY country_code, indicator_type
