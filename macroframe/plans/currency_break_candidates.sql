-- Reference result of currency_break_candidates, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
, wages AS (SELECT country_code, year, value_usd FROM panel WHERE indicator_type = 'monthly_wage' AND value_usd > 0),
events AS (
  SELECT country_code, switch_year AS event FROM redenominations
  UNION ALL SELECT country_code, adoption_year FROM euro_adoptions
)
SELECT w.country_code, w.year, b.year AS prev_year, b.value_usd AS prev_value_usd, w.value_usd,
       w.value_usd / b.value_usd AS ratio,
       EXISTS (SELECT 1 FROM events e WHERE e.country_code = w.country_code AND e.event > b.year AND e.event <= w.year) AS known_event
FROM wages w JOIN wages b ON b.country_code = w.country_code
 AND b.year = (SELECT max(year) FROM wages v WHERE v.country_code = w.country_code AND v.year < w.year)
WHERE w.value_usd / b.value_usd >= 5 OR w.value_usd / b.value_usd <= 0.2
