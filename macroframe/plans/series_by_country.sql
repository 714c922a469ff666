-- Reference result of series_by_country, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, indicator_type,
       list({'year': year, 'value': value, 'value_usd': value_usd} ORDER BY year) AS series,
       CAST(count(*) AS INTEGER) AS points
FROM panel GROUP BY country_code, indicator_type
