-- Reference result of series_gaps, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
spans AS (SELECT country_code, indicator_type, min(year) AS lo, max(year) AS hi FROM panel GROUP BY 1, 2),
candidates AS (
  SELECT s.country_code, s.indicator_type, g.y AS year
  FROM spans s, LATERAL (SELECT unnest(range(s.lo + 1, s.hi)) AS y) g
)
SELECT c.country_code, c.indicator_type, c.year,
       (SELECT max(p.year) FROM panel p WHERE p.country_code = c.country_code AND p.indicator_type = c.indicator_type AND p.year < c.year) AS prev_year,
       (SELECT min(p.year) FROM panel p WHERE p.country_code = c.country_code AND p.indicator_type = c.indicator_type AND p.year > c.year) AS next_year
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.country_code = c.country_code AND p.indicator_type = c.indicator_type AND p.year = c.year)
