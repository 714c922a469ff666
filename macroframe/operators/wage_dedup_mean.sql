-- Reference result of wage_dedup_mean, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, year, value FROM wage_mean
