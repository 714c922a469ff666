-- Reference result of fao_food_cpi_feed, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name, year, months_code, cpi_food, indicator, source FROM food
