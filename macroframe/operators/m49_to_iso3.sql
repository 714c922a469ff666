-- Reference result of m49_to_iso3, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
codes AS (
  SELECT DISTINCT area_code_m49 AS raw_code,
         trim(regexp_replace(area_code_m49, '^\s+|\s+$', '', 'g'), '''"') AS clean_code
  FROM fao_price_rows WHERE area_code_m49 IS NOT NULL
)
SELECT c.raw_code, c.clean_code, m.iso3,
       (SELECT min(iso3) FROM country_codes cc WHERE cc.m49 = c.clean_code) AS exact_iso3
FROM codes c LEFT JOIN cc_m49 m
  ON m.k = CASE WHEN regexp_full_match(c.clean_code, '[0-9]+')
                THEN coalesce(nullif(ltrim(c.clean_code, '0'), ''), '0') END
