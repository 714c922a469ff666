-- Reference result of panel_completeness, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
p AS (SELECT indicator_type AS i, country_code AS c, year // 10 * 10 AS d, year, value_usd FROM panel),
levels AS (
  SELECT CASE WHEN a THEN i END AS i, CASE WHEN b THEN c END AS c, CASE WHEN e THEN d END AS d,
         count(*) AS rows, count(value_usd) AS usd_rows, count(DISTINCT c) AS countries
  FROM p, (VALUES (true), (false)) x(a), (VALUES (true), (false)) y(b), (VALUES (true), (false)) z(e)
  GROUP BY a, b, e, CASE WHEN a THEN i END, CASE WHEN b THEN c END, CASE WHEN e THEN d END
),
counted AS (
  SELECT *, CASE WHEN i IS NULL THEN (SELECT count(DISTINCT i) FROM p) ELSE 1 END
          * CASE WHEN c IS NULL THEN (SELECT count(DISTINCT c) FROM p) ELSE 1 END
          * (SELECT count(DISTINCT q.year) FROM p q WHERE l.d IS NULL OR q.d = l.d) AS possible
  FROM levels l
)
SELECT i AS indicator_type, c AS country_code, d AS decade, rows, usd_rows, countries, possible, 100.0 * rows / possible AS filled_pct
FROM counted
