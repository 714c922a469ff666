-- Reference result of wb_fx_feed, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, b.n AS country_name, year, b.v AS exchange_rate FROM wb_fx
