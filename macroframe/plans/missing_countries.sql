-- Reference result of missing_countries, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT c.country_code, c.country_code || ' — ' || coalesce(d.country_name, '') AS country_label
FROM (SELECT DISTINCT country_code FROM redenominations) c
LEFT JOIN directory d ON d.country_code = c.country_code
WHERE c.country_code NOT IN (SELECT country_code FROM scan WHERE indicator_type = 'monthly_wage')
