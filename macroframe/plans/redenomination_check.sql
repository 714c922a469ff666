-- Reference result of redenomination_check, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT e.country_code, e.switch_year, e.factor,
       wb.value AS wage_before, wa.value AS wage_at,
       CASE WHEN wb.value <> 0 THEN wa.value / wb.value END AS wage_ratio,
       fb.exchange_rate AS fx_before, fa.exchange_rate AS fx_at,
       wb.value_usd AS usd_before, wa.value_usd AS usd_at
FROM (SELECT DISTINCT country_code, switch_year, factor FROM redenominations) e
LEFT JOIN panel wb ON wb.country_code = e.country_code AND wb.indicator_type = 'monthly_wage' AND wb.year = e.switch_year - 1
LEFT JOIN panel wa ON wa.country_code = e.country_code AND wa.indicator_type = 'monthly_wage' AND wa.year = e.switch_year
LEFT JOIN fx fb ON fb.country_code = e.country_code AND fb.year = e.switch_year - 1
LEFT JOIN fx fa ON fa.country_code = e.country_code AND fa.year = e.switch_year
