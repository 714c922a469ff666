-- Reference result of earliest_common_year, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
totals AS (SELECT indicator_type, count(DISTINCT country_code) AS countries FROM scan GROUP BY 1)
SELECT t.indicator_type, t.countries,
       (SELECT min(year) FROM (SELECT year FROM scan s WHERE s.indicator_type = t.indicator_type
                               GROUP BY year HAVING count(DISTINCT country_code) = t.countries)) AS base_year
FROM totals t
