-- Reference result of run_audit, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
src3 AS (SELECT * FROM src WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> '')
SELECT 'cpi_rows' AS metric, count(*) AS value FROM src3 WHERE indicator_type = 'cpi'
UNION ALL SELECT 'food_cpi_rows', count(*) FROM src3 WHERE indicator_type = 'food_cpi'
UNION ALL SELECT 'wage_rows', count(*) FROM src3 WHERE indicator_type = 'monthly_wage'
UNION ALL SELECT 'house_price_rows', count(*) FROM src3 WHERE indicator_type = 'housing_price_index'
UNION ALL SELECT 'fx_rows', count(*) FROM fx
UNION ALL SELECT 'unified_rows', count(*) FROM unified
UNION ALL SELECT 'usd_rows', count(*) FROM unified WHERE value_usd IS NOT NULL
UNION ALL SELECT 'sparse_countries', count(*) FROM (
            SELECT country_code FROM unified WHERE indicator_type = 'monthly_wage'
            GROUP BY country_code HAVING count(*) < 3)
UNION ALL SELECT 'sparse_rows_removed', (SELECT count(*) FROM unified) - (SELECT count(*) FROM kept)
UNION ALL SELECT 'written_rows', count(*) FROM panel
