-- Reference result of country_view_all, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
firsts AS (SELECT country_code, indicator_type, min(year) AS first_year FROM scan GROUP BY 1, 2),
bases AS (SELECT country_code, max(first_year) AS base_year FROM firsts GROUP BY 1)
SELECT s.country_code, s.indicator_type,
       CASE s.indicator_type WHEN 'cpi' THEN 'CPI' WHEN 'food_cpi' THEN 'Food CPI'
            WHEN 'monthly_wage' THEN 'Monthly Wage' WHEN 'housing_price_index' THEN 'Housing Price Index' END AS indicator_label,
       s.year, s.value AS measure, b.base_year,
       round(s.value / nullif(bv.value, 0) * 100, 2) AS index_value
FROM scan s JOIN bases b ON s.country_code = b.country_code
LEFT JOIN scan bv ON bv.country_code = s.country_code AND bv.indicator_type = s.indicator_type AND bv.year = b.base_year
