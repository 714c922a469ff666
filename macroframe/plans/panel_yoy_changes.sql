-- Reference result of panel_yoy_changes, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT p.country_code, p.indicator_type, p.year, p.value, b.value AS prev_value,
       (p.value / nullif(b.value, 0) - 1) * 100 AS change_pct
FROM panel p LEFT JOIN panel b
  ON b.country_code = p.country_code AND b.indicator_type = p.indicator_type AND b.year = p.year - 1
