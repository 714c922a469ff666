-- Reference result of sparse_wage_series, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, count(*) AS wage_rows, list(year ORDER BY year) AS years
FROM wage_red WHERE length(country_code) = 3
GROUP BY country_code HAVING count(*) < 3
