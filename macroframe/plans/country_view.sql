-- Reference result of country_view, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
chosen AS (
  SELECT arg_min(country_code, {'n': -n, 'c': country_code}) AS c
  FROM (SELECT country_code, count(*) AS n FROM scan GROUP BY 1)
),
rows AS (SELECT * FROM scan WHERE country_code = (SELECT c FROM chosen)),
firsts AS (SELECT indicator_type, min(year) AS first_year FROM rows GROUP BY 1),
base AS (SELECT max(first_year) AS base_year FROM firsts)
SELECT r.country_code, r.indicator_type,
       CASE r.indicator_type WHEN 'cpi' THEN 'CPI' WHEN 'food_cpi' THEN 'Food CPI'
            WHEN 'monthly_wage' THEN 'Monthly Wage' WHEN 'housing_price_index' THEN 'Housing Price Index' END AS indicator_label,
       r.year, r.value AS measure, b.base_year,
       round(r.value / nullif(bv.value, 0) * 100, 2) AS index_value
FROM rows r CROSS JOIN base b
LEFT JOIN rows bv ON bv.indicator_type = r.indicator_type AND bv.year = b.base_year
