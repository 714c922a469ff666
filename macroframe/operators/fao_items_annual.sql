-- Reference result of fao_items_annual, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT area_code, item_code, year, avg(value) AS value, count(DISTINCT months_code) AS months, count(*) AS rows
FROM fao_cur WHERE value IS NOT NULL AND isfinite(value)
GROUP BY area_code, item_code, year
