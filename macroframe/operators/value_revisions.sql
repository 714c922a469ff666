-- Reference result of value_revisions, for DuckDB over the landed tables.
WITH obs AS (
  SELECT indicator.id AS indicator_id, countryiso3code AS country_code,
         try_cast(trim(date) AS INTEGER) AS year, fetch_id, fetched_at, value
  FROM wb_records
  WHERE countryiso3code IS NOT NULL AND countryiso3code <> ''
    AND regexp_full_match(trim(date), '[+-]?[0-9]+') AND value IS NOT NULL AND isfinite(value)
)
SELECT indicator_id, country_code, year,
       count(DISTINCT fetch_id) AS fetches, count(DISTINCT value) AS distinct_values,
       arg_min(value, {'t': fetched_at, 'f': fetch_id, 'v': -value}) AS first_value,
       arg_max(value, {'t': fetched_at, 'f': fetch_id, 'v': value}) AS current_value,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM obs GROUP BY indicator_id, country_code, year
HAVING count(DISTINCT value) > 1
