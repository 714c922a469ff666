-- Reference result of distinct_options, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT 'country' AS kind, s.country_code AS code, s.country_code || ' — ' || coalesce(d.country_name, '') AS label
FROM (SELECT DISTINCT country_code FROM scan) s LEFT JOIN directory d ON s.country_code = d.country_code
UNION ALL
SELECT 'indicator', indicator_type,
       CASE indicator_type WHEN 'cpi' THEN 'CPI' WHEN 'food_cpi' THEN 'Food CPI'
            WHEN 'monthly_wage' THEN 'Monthly Wage' WHEN 'housing_price_index' THEN 'Housing Price Index'
            ELSE indicator_type END
FROM (SELECT DISTINCT indicator_type FROM scan)
