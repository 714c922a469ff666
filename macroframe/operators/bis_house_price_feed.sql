-- Reference result of bis_house_price_feed, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, country_name, year, housing_price_index, indicator, source FROM bis
