-- Reference result of m49_to_name, for DuckDB over the landed tables.
WITH codes AS (
  SELECT DISTINCT area_code_m49 AS raw_code,
         trim(regexp_replace(area_code_m49, '^\s+|\s+$', '', 'g'), '''"') AS clean_code
  FROM fao_price_rows WHERE area_code_m49 IS NOT NULL
)
SELECT raw_code, clean_code, coalesce((
  SELECT arg_min(m49_name, iso3) FROM country_codes
  WHERE m49_name <> '' AND try_cast(m49 AS BIGINT) = try_cast(clean_code AS BIGINT)
), clean_code) AS name
FROM codes
