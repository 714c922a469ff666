-- Reference result of compare_countries, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
chosen AS (SELECT DISTINCT country_code FROM euro_adoptions),
rows AS (SELECT * FROM scan WHERE indicator_type = 'cpi' AND country_code IN (SELECT country_code FROM chosen)),
base AS (
  SELECT (SELECT min(year) FROM (SELECT year FROM rows GROUP BY year
          HAVING count(DISTINCT country_code) = (SELECT count(DISTINCT country_code) FROM rows))) AS base_year
)
SELECT r.country_code, r.year, r.country_code || ' — ' || coalesce(d.country_name, '') AS country_label,
       r.value AS measure, b.base_year, round(r.value / nullif(bv.value, 0) * 100, 2) AS index_value
FROM rows r CROSS JOIN base b
LEFT JOIN rows bv ON bv.country_code = r.country_code AND bv.year = b.base_year
LEFT JOIN directory d ON d.country_code = r.country_code
