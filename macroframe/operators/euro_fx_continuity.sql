-- Reference result of euro_fx_continuity, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT e.country_code, e.adoption_year, e.units_per_eur,
       r.b.v AS raw_before, b.exchange_rate AS rate_before, a.exchange_rate AS rate_at,
       CASE WHEN b.exchange_rate <> 0 THEN a.exchange_rate / b.exchange_rate END AS ratio
FROM euro_adoptions e
LEFT JOIN wb_fx r ON r.country_code = e.country_code AND r.year = e.adoption_year - 1
LEFT JOIN fx b ON b.country_code = e.country_code AND b.year = e.adoption_year - 1
LEFT JOIN fx a ON a.country_code = e.country_code AND a.year = e.adoption_year
