-- Reference result of compare_all_countries, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
totals AS (SELECT indicator_type, count(DISTINCT country_code) AS n FROM scan GROUP BY 1),
base AS (
  SELECT t.indicator_type,
         (SELECT min(year) FROM (SELECT year FROM scan s WHERE s.indicator_type = t.indicator_type
                                 GROUP BY year HAVING count(DISTINCT country_code) = t.n)) AS base_year
  FROM totals t
)
SELECT s.indicator_type, s.country_code, s.year,
       s.country_code || ' — ' || coalesce(d.country_name, '') AS country_label,
       s.value AS measure, b.base_year,
       round(s.value / nullif(bv.value, 0) * 100, 2) AS index_value
FROM scan s JOIN base b ON s.indicator_type = b.indicator_type
LEFT JOIN scan bv ON bv.indicator_type = s.indicator_type AND bv.country_code = s.country_code AND bv.year = b.base_year
LEFT JOIN directory d ON d.country_code = s.country_code
