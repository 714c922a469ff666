-- Reference result of panel_scan, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name, year, value, value_usd, indicator_type FROM scan
