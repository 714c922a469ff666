-- Reference result of compact_feeds, for DuckDB over the landed tables.
WITH held AS (
  SELECT 'wb_records' AS feed, fetch_id, fetched_at, {'a': indicator.id, 'b': countryiso3code} AS area FROM wb_records
  UNION ALL SELECT 'fao_price_rows', fetch_id, fetched_at, {'a': CAST(area_code AS VARCHAR), 'b': NULL} FROM fao_price_rows
  UNION ALL SELECT 'bis_price_rows', fetch_id, fetched_at, {'a': ref_area, 'b': NULL} FROM bis_price_rows
  UNION ALL SELECT 'ilo_wage_rows', fetch_id, fetched_at, {'a': trim(ref_area, E' \t\n\r\f\v'), 'b': NULL} FROM ilo_wage_rows
  UNION ALL SELECT 'ilo_sector_rows', fetch_id, fetched_at, {'a': trim(ref_area, E' \t\n\r\f\v'), 'b': NULL} FROM ilo_sector_rows
),
latest AS (SELECT feed, area, arg_max(fetch_id, {'t': fetched_at, 'i': fetch_id}) AS latest FROM held GROUP BY feed, area)
SELECT h.feed, h.fetch_id, count(*) AS rows, count(*) FILTER (WHERE h.fetch_id = l.latest) AS kept_rows
FROM held h JOIN latest l ON h.feed = l.feed AND h.area IS NOT DISTINCT FROM l.area
GROUP BY h.feed, h.fetch_id
