-- Reference result of country_directory, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name FROM directory
