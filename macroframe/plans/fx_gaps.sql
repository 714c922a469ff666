-- Reference result of fx_gaps, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT g.country_code, g.year,
       (SELECT max(year) FROM fx WHERE fx.country_code = g.country_code AND fx.year < g.year) AS prev_year,
       (SELECT min(year) FROM fx WHERE fx.country_code = g.country_code AND fx.year > g.year) AS next_year,
       (SELECT count(*) FROM panel p WHERE p.country_code = g.country_code AND p.year = g.year) AS panel_rows
FROM (SELECT country_code, unnest(range(min(year), max(year))) AS year FROM fx GROUP BY country_code) g
WHERE NOT EXISTS (SELECT 1 FROM fx WHERE fx.country_code = g.country_code AND fx.year = g.year)
