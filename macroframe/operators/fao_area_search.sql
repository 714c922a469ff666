-- Reference result of fao_area_search, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
term AS (SELECT arg_min(country_code, {'a': area_code, 'c': country_code}) AS t FROM food),
areas AS (
  SELECT f.area_code, count(*) AS n, min(f.country_code) AS m49,
         bool_or(f.country_code = t.t OR CAST(f.area_code AS VARCHAR) = t.t) AS code_hit,
         bool_or(regexp_matches(f.country_name, t.t, 'i')) AS name_hit
  FROM food f, term t GROUP BY f.area_code
),
best AS (
  SELECT area_code FROM areas
  WHERE code_hit OR (name_hit AND NOT (SELECT coalesce(bool_or(code_hit), false) FROM areas))
  ORDER BY CASE WHEN code_hit THEN 1 ELSE 2 END, n DESC, m49 LIMIT 1
)
SELECT country_code, country_name, year, months_code, cpi_food, indicator, source
FROM food WHERE area_code IN (SELECT area_code FROM best)
