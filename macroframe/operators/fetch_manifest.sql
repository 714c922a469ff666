-- Reference result of fetch_manifest, for DuckDB over the landed tables.
WITH m AS (
  SELECT 'wb_records' AS feed, fetch_id, min(fetched_at) AS fetched_at, count(*) AS rows,
         count(DISTINCT coalesce(countryiso3code, chr(0))) AS areas,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM wb_records w2 WHERE w2.fetch_id = w.fetch_id)) AS repeated_rows
  FROM wb_records w GROUP BY fetch_id
  UNION ALL
  SELECT 'fao_price_rows', fetch_id, min(fetched_at), count(*), count(DISTINCT area_code),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fao_price_rows w2 WHERE w2.fetch_id = w.fetch_id))
  FROM fao_price_rows w GROUP BY fetch_id
  UNION ALL
  SELECT 'bis_price_rows', fetch_id, min(fetched_at), count(*), count(DISTINCT ref_area),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bis_price_rows w2 WHERE w2.fetch_id = w.fetch_id))
  FROM bis_price_rows w GROUP BY fetch_id
  UNION ALL
  SELECT 'ilo_wage_rows', fetch_id, min(fetched_at), count(*),
         count(DISTINCT regexp_replace(ref_area, '^\s+|\s+$', '', 'g')),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ilo_wage_rows w2 WHERE w2.fetch_id = w.fetch_id))
  FROM ilo_wage_rows w GROUP BY fetch_id
  UNION ALL
  SELECT 'ilo_sector_rows', fetch_id, min(fetched_at), count(*),
         count(DISTINCT regexp_replace(ref_area, '^\s+|\s+$', '', 'g')),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ilo_sector_rows w2 WHERE w2.fetch_id = w.fetch_id))
  FROM ilo_sector_rows w GROUP BY fetch_id
)
SELECT m.feed, m.fetch_id, m.fetched_at, m.rows, m.areas, m.repeated_rows,
       EXISTS (SELECT 1 FROM m m2 WHERE m2.feed = m.feed AND m2.fetch_id < m.fetch_id AND m2.fetched_at > m.fetched_at) AS late
FROM m
