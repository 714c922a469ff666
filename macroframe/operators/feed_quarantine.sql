-- Reference result of feed_quarantine, for DuckDB over the landed tables.
WITH r AS (
  SELECT 'wb_records' AS feed, fetch_id, 'bad_date' AS reason FROM wb_records
  WHERE trim(date) <> '' AND NOT regexp_full_match(trim(date), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'fao_price_rows', fetch_id, 'bad_m49' FROM fao_price_rows
  WHERE area_code_m49 IS NULL
     OR NOT regexp_full_match(trim(regexp_replace(area_code_m49, '^\s+|\s+$', '', 'g'), '''"'), '[0-9]+')
  UNION ALL
  SELECT 'bis_price_rows', fetch_id, 'bad_period' FROM bis_price_rows WHERE NOT regexp_matches(time_period, '[0-9]{4}')
  UNION ALL
  SELECT 'bis_price_rows', fetch_id, 'nan_value' FROM bis_price_rows WHERE isnan(obs_value + 0.0)
  UNION ALL
  SELECT 'ilo_wage_rows', fetch_id, 'bad_time' FROM ilo_wage_rows
  WHERE coalesce(trim(time), '') = '' OR NOT regexp_full_match(trim(time), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'ilo_wage_rows', fetch_id, 'bad_value' FROM ilo_wage_rows
  WHERE coalesce(trim(obs_value), '') <> ''
    AND NOT coalesce(isfinite(CASE WHEN regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                   THEN try_cast(trim(obs_value) AS DOUBLE) END), false)
  UNION ALL
  SELECT 'ilo_sector_rows', fetch_id, 'bad_time' FROM ilo_sector_rows
  WHERE coalesce(trim(time), '') = '' OR NOT regexp_full_match(trim(time), '[+-]?[0-9]+')
  UNION ALL
  SELECT 'ilo_sector_rows', fetch_id, 'bad_value' FROM ilo_sector_rows
  WHERE coalesce(trim(obs_value), '') <> ''
    AND NOT coalesce(isfinite(CASE WHEN regexp_full_match(trim(obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                   THEN try_cast(trim(obs_value) AS DOUBLE) END), false)
  UNION ALL
  SELECT 'oecd_messages', message_id, 'bad_json' FROM oecd_messages WHERE NOT coalesce(json_valid(body), false)
)
SELECT feed, fetch_id, reason, count(*) AS rows FROM r GROUP BY feed, fetch_id, reason
