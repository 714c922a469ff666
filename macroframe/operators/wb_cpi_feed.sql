-- Reference result of wb_cpi_feed, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, b.n AS country_name, year, b.v AS cpi_total, b.i AS indicator, b.id AS indicator_id FROM wb_cpi
