-- Reference result of unmapped_codes, for DuckDB over the landed tables.
WITH countries AS (SELECT * FROM country_codes WHERE length(iso3) = 3),
m49k AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(m49, '[0-9]+') THEN coalesce(nullif(ltrim(m49, '0'), ''), '0') END AS k
  FROM countries
),
codes AS (
  SELECT 'wb_records' AS feed, coalesce(countryiso3code, '') AS code,
         coalesce(countryiso3code, '') IN (SELECT iso3 FROM countries) AS mapped
  FROM wb_records
  UNION ALL
  SELECT 'ilo_wage_rows', regexp_replace(ref_area, '^\s+|\s+$', '', 'g'),
         regexp_replace(ref_area, '^\s+|\s+$', '', 'g') IN (SELECT iso3 FROM countries)
  FROM ilo_wage_rows
  UNION ALL
  SELECT 'ilo_sector_rows', regexp_replace(ref_area, '^\s+|\s+$', '', 'g'),
         regexp_replace(ref_area, '^\s+|\s+$', '', 'g') IN (SELECT iso3 FROM countries)
  FROM ilo_sector_rows
  UNION ALL
  SELECT 'fao_price_rows', c, coalesce(
           CASE WHEN regexp_full_match(c, '[0-9]+') THEN coalesce(nullif(ltrim(c, '0'), ''), '0') END
             IN (SELECT k FROM m49k WHERE k IS NOT NULL), false)
  FROM (SELECT trim(regexp_replace(area_code_m49, '^\s+|\s+$', '', 'g'), '''"') AS c FROM fao_price_rows)
  UNION ALL
  SELECT 'bis_price_rows', regexp_replace(ref_area, '^\s+|\s+$', '', 'g'),
         upper(regexp_replace(ref_area, '^\s+|\s+$', '', 'g')) IN (SELECT iso2 FROM countries WHERE iso2 IS NOT NULL)
  FROM bis_price_rows
)
SELECT feed, code, count(*) AS rows FROM codes WHERE NOT coalesce(mapped, false) GROUP BY feed, code
