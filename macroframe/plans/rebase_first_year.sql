-- Reference result of rebase_first_year, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT s.country_code, s.indicator_type, s.year, s.value,
       round(s.value / nullif(b.value, 0) * 100, 2) AS index_value
FROM scan s JOIN (
  SELECT country_code, indicator_type, arg_min(value, year) AS value FROM scan GROUP BY 1, 2
) b ON s.country_code = b.country_code AND s.indicator_type = b.indicator_type
