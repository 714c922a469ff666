-- Reference result of fx_table, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, year, exchange_rate FROM fx
