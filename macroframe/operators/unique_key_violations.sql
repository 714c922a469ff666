-- Reference result of unique_key_violations, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT ind AS indicator_id, countryiso3code AS country_code, yr AS year,
       count(*) AS records, count(DISTINCT value) AS distinct_values
FROM wb_cur WHERE yr IS NOT NULL
GROUP BY ind, countryiso3code, yr HAVING count(*) > 1
