-- Reference result of food_cpi_annual, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name, year, value FROM food_annual
