-- Reference result of feed_freshness, for DuckDB over the landed tables.
WITH a AS (
  SELECT 'wb_records' AS feed, countryiso3code AS area, fetch_id, fetched_at FROM wb_records
  UNION ALL SELECT 'fao_price_rows', CAST(area_code AS VARCHAR), fetch_id, fetched_at FROM fao_price_rows
  UNION ALL SELECT 'bis_price_rows', ref_area, fetch_id, fetched_at FROM bis_price_rows
  UNION ALL SELECT 'ilo_wage_rows', regexp_replace(ref_area, '^\s+|\s+$', '', 'g'), fetch_id, fetched_at FROM ilo_wage_rows
  UNION ALL SELECT 'ilo_sector_rows', regexp_replace(ref_area, '^\s+|\s+$', '', 'g'), fetch_id, fetched_at FROM ilo_sector_rows
)
SELECT feed, area, count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at
FROM a GROUP BY feed, area
