-- Reference result of ilo_wage_feed, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name, year, gross_wage, origin, currency, source FROM wage_feed
