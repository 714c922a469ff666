-- Reference result of ordered_panel_export, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT row_number() OVER (ORDER BY country_code, year, indicator_type) AS position,
       country_code, country_name, year, indicator_type, value, value_usd
FROM scan
