-- Reference result of wages_vs_prices, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT w.country_code, w.year,
       w.value_rebased / nullif(c.value_rebased, 0) * 100 AS vs_cpi,
       w.value_rebased / nullif(f.value_rebased, 0) * 100 AS vs_food_cpi,
       w.value_rebased / nullif(h.value_rebased, 0) * 100 AS vs_housing
FROM panel w
LEFT JOIN panel c ON c.country_code = w.country_code AND c.year = w.year AND c.indicator_type = 'cpi'
LEFT JOIN panel f ON f.country_code = w.country_code AND f.year = w.year AND f.indicator_type = 'food_cpi'
LEFT JOIN panel h ON h.country_code = w.country_code AND h.year = w.year AND h.indicator_type = 'housing_price_index'
WHERE w.indicator_type = 'monthly_wage' AND w.value_rebased IS NOT NULL
