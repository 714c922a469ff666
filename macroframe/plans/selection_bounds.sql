-- Reference result of selection_bounds, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT 'country' AS kind, country_code AS code, min(year) AS first_year, max(year) AS last_year,
       count(value_usd) > 0 AS has_usd
FROM scan GROUP BY country_code
UNION ALL
SELECT 'indicator', indicator_type, min(year), max(year), count(value_usd) > 0 FROM scan GROUP BY indicator_type
