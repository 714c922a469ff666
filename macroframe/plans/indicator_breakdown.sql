-- Reference result of indicator_breakdown, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT indicator_type, count(*) AS rows, count(DISTINCT country_code) AS countries FROM panel GROUP BY indicator_type
