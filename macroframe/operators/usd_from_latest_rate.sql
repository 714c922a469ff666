-- Reference result of usd_from_latest_rate, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT p.country_code, p.indicator_type, p.year, p.value, r.year AS rate_year, r.exchange_rate,
       round(p.value / r.exchange_rate, 4) AS value_usd
FROM panel p LEFT JOIN fx r
  ON r.country_code = p.country_code AND r.exchange_rate <> 0 AND r.year = (
    SELECT max(f.year) FROM fx f
    WHERE f.country_code = p.country_code AND f.exchange_rate <> 0 AND f.year BETWEEN p.year - 3 AND p.year)
