-- Reference result of panel_overview, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT count(*) AS rows, count(DISTINCT country_code) AS countries, count(DISTINCT indicator_type) AS indicators,
       coalesce(min(year), 0) AS first_year, coalesce(max(year), 0) AS last_year
FROM panel
