-- Reference result of latest_first_year, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, max(first_year) AS base_year, count(*) AS indicators
FROM (SELECT country_code, indicator_type, min(year) AS first_year FROM scan GROUP BY 1, 2)
GROUP BY country_code
