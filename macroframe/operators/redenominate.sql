-- Reference result of redenominate, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, year, value FROM wage_red
