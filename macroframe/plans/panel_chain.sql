-- Reference CTEs for DuckDB: the panel build over the landed tables,
-- written as plainly as possible (latest fetch by max time, then max id;
-- correlated counts; self joins), to check the Spark plans against.
wb AS (
  SELECT *, indicator.id AS ind,
         CASE WHEN regexp_full_match(trim(date), '[+-]?[0-9]+') THEN try_cast(trim(date) AS INTEGER) END AS yr
  FROM wb_records
  WHERE countryiso3code IS NOT NULL AND countryiso3code <> ''
),
wb_latest_t AS (
  SELECT ind, countryiso3code, max(fetched_at) AS t FROM wb GROUP BY ind, countryiso3code
),
wb_latest AS (
  SELECT w.ind, w.countryiso3code, max(w.fetch_id) AS fid
  FROM wb w JOIN wb_latest_t l
    ON w.ind IS NOT DISTINCT FROM l.ind AND w.countryiso3code = l.countryiso3code AND w.fetched_at = l.t
  GROUP BY w.ind, w.countryiso3code
),
wb_cur AS (
  SELECT w.* FROM wb w JOIN wb_latest l
    ON w.ind IS NOT DISTINCT FROM l.ind AND w.countryiso3code = l.countryiso3code AND w.fetch_id = l.fid
),
wb_cpi AS (
  SELECT countryiso3code AS country_code, yr AS year,
         max({'v': value, 'hn': country.value IS NOT NULL, 'n': country.value,
              'hi': indicator.value IS NOT NULL, 'i': indicator.value, 'id': indicator.id}) AS b
  FROM wb_cur
  WHERE ind = 'FP.CPI.TOTL' AND value IS NOT NULL AND isfinite(value) AND yr BETWEEN 1980 AND 2026
  GROUP BY countryiso3code, yr
),
wb_fx AS (
  SELECT countryiso3code AS country_code, yr AS year,
         max({'v': value, 'hn': country.value IS NOT NULL, 'n': country.value}) AS b
  FROM wb_cur
  WHERE ind = 'PA.NUS.FCRF' AND value IS NOT NULL AND isfinite(value) AND yr BETWEEN 1960 AND 2026
  GROUP BY countryiso3code, yr
),
fx AS (
  SELECT f.country_code, f.year,
         CASE WHEN e.adoption_year IS NOT NULL AND f.year < e.adoption_year
              THEN f.b.v / e.units_per_eur ELSE f.b.v END AS exchange_rate
  FROM wb_fx f LEFT JOIN euro_adoptions e ON f.country_code = e.country_code
),
fao_latest_t AS (SELECT area_code, max(fetched_at) AS t FROM fao_price_rows GROUP BY area_code),
fao_latest AS (
  SELECT f.area_code, max(f.fetch_id) AS fid
  FROM fao_price_rows f JOIN fao_latest_t l ON f.area_code = l.area_code AND f.fetched_at = l.t
  GROUP BY f.area_code
),
fao_cur AS (
  SELECT f.* FROM fao_price_rows f JOIN fao_latest l ON f.area_code = l.area_code AND f.fetch_id = l.fid
),
food AS (
  SELECT area_code,
         coalesce(trim(regexp_replace(area_code_m49, '^\s+|\s+$', '', 'g'), '''"'), '') AS country_code,
         regexp_replace(area, '^\s+|\s+$', '', 'g') AS country_name,
         year, months_code, value AS cpi_food,
         regexp_replace(item, '^\s+|\s+$', '', 'g') AS indicator,
         'FAOSTAT' AS source
  FROM fao_cur
  WHERE item_code = 23013 AND value IS NOT NULL AND isfinite(value)
),
cc_m49 AS (
  SELECT k, min(iso3) AS iso3 FROM (
    SELECT iso3, CASE WHEN regexp_full_match(m49, '[0-9]+') THEN coalesce(nullif(ltrim(m49, '0'), ''), '0') END AS k
    FROM country_codes
  ) WHERE k IS NOT NULL GROUP BY k
),
food_annual AS (
  SELECT m.iso3 AS country_code, coalesce(min(nullif(f.country_name, '')), '') AS country_name,
         f.year, avg(f.cpi_food) AS value
  FROM food f JOIN cc_m49 m
    ON m.k = CASE WHEN regexp_full_match(f.country_code, '[0-9]+')
                  THEN coalesce(nullif(ltrim(f.country_code, '0'), ''), '0') END
  GROUP BY m.iso3, f.year
),
bis_latest_t AS (SELECT ref_area, max(fetched_at) AS t FROM bis_price_rows GROUP BY ref_area),
bis_latest AS (
  SELECT b.ref_area, max(b.fetch_id) AS fid
  FROM bis_price_rows b JOIN bis_latest_t l ON b.ref_area = l.ref_area AND b.fetched_at = l.t
  GROUP BY b.ref_area
),
bis_rows AS (
  SELECT regexp_replace(b.ref_area, '^\s+|\s+$', '', 'g') AS area,
         CAST(regexp_extract(b.time_period, '([0-9]{4})', 1) AS INTEGER) AS year, b.obs_value
  FROM bis_price_rows b JOIN bis_latest l ON b.ref_area = l.ref_area AND b.fetch_id = l.fid
  WHERE b.freq = 'Q' AND b.value = 'N' AND b.unit_measure = '628'
    AND b.obs_value IS NOT NULL AND NOT isnan(b.obs_value) AND regexp_matches(b.time_period, '[0-9]{4}')
),
cc_iso2 AS (
  SELECT iso2, min({'iso3': iso3, 'name': iso2_name}) AS b FROM country_codes WHERE iso2 IS NOT NULL GROUP BY iso2
),
bis AS (
  SELECT c.b.iso3 AS country_code, coalesce(c.b.name, c.b.iso3) AS country_name, r.year,
         -- exact mean of the quarters, rounded half up to cents in integer arithmetic
         coalesce(sum(r.obs_value) FILTER (WHERE isinf(r.obs_value)),
           ((200 * sum(CAST(round(CASE WHEN isfinite(r.obs_value) THEN r.obs_value END * 10000000000) AS HUGEINT)) + count(*) * 10000000000)
             // (count(*) * 20000000000)) / 100.0) AS housing_price_index,
         'Residential property price index (2010=100)' AS indicator, 'BIS' AS source
  FROM bis_rows r JOIN cc_iso2 c ON r.area = c.iso2
  WHERE r.year BETWEEN 1980 AND 2027
  GROUP BY c.b.iso3, coalesce(c.b.name, c.b.iso3), r.year
),
ilo_p AS (SELECT *, regexp_replace(ref_area, '^\s+|\s+$', '', 'g') AS area FROM ilo_wage_rows),
ilo_p_latest_t AS (SELECT area, max(fetched_at) AS t FROM ilo_p GROUP BY area),
ilo_p_latest AS (
  SELECT p.area, max(p.fetch_id) AS fid FROM ilo_p p JOIN ilo_p_latest_t l ON p.area = l.area AND p.fetched_at = l.t
  GROUP BY p.area
),
ilo_p_parsed AS (
  SELECT * FROM (
    SELECT p.area AS country_code, p.sex, p.classif1,
           CASE WHEN regexp_full_match(trim(p.time), '[+-]?[0-9]+') THEN try_cast(trim(p.time) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(trim(p.obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(p.obs_value) AS DOUBLE) END AS v
    FROM ilo_p p JOIN ilo_p_latest l ON p.area = l.area AND p.fetch_id = l.fid
  ) WHERE country_code <> '' AND year IS NOT NULL AND v IS NOT NULL AND isfinite(v)
),
ilo_s AS (SELECT *, regexp_replace(ref_area, '^\s+|\s+$', '', 'g') AS area FROM ilo_sector_rows),
ilo_s_latest_t AS (SELECT area, max(fetched_at) AS t FROM ilo_s GROUP BY area),
ilo_s_latest AS (
  SELECT s.area, max(s.fetch_id) AS fid FROM ilo_s s JOIN ilo_s_latest_t l ON s.area = l.area AND s.fetched_at = l.t
  GROUP BY s.area
),
ilo_s_parsed AS (
  SELECT * FROM (
    SELECT s.area AS country_code, s.sex, s.classif1, s.classif2, s.source,
           CASE WHEN regexp_full_match(trim(s.time), '[+-]?[0-9]+') THEN try_cast(trim(s.time) AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(trim(s.obs_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(trim(s.obs_value) AS DOUBLE) END AS v
    FROM ilo_s s JOIN ilo_s_latest l ON s.area = l.area AND s.fetch_id = l.fid
  ) WHERE country_code <> '' AND year IS NOT NULL AND v IS NOT NULL AND isfinite(v)
),
wage_primary AS (
  SELECT country_code, year, v AS gross_wage FROM ilo_p_parsed WHERE sex = 'SEX_T' AND classif1 = 'CUR_TYPE_LCU'
),
wage_sector AS (
  SELECT country_code, year, gross_wage, is_fallback FROM (
    SELECT country_code, year,
           coalesce(avg(v) FILTER (WHERE sex = 'SEX_T'),
                    (avg(v) FILTER (WHERE sex = 'SEX_M') + avg(v) FILTER (WHERE sex = 'SEX_F')) / 2) AS gross_wage,
           avg(v) FILTER (WHERE sex = 'SEX_T') IS NULL AS is_fallback
    FROM ilo_s_parsed
    WHERE classif1 = 'ECO_SECTOR_TOTAL' AND classif2 = 'CUR_TYPE_LCU' AND sex IN ('SEX_T', 'SEX_M', 'SEX_F')
    GROUP BY country_code, year
  ) WHERE gross_wage IS NOT NULL
),
wage_feed AS (
  SELECT country_code, '' AS country_name, year, gross_wage, 'primary' AS origin, 'LCU' AS currency, 'ILOSTAT' AS source
  FROM wage_primary
  UNION ALL
  SELECT country_code, '', year, gross_wage, 'sector', 'LCU', 'ILOSTAT' FROM wage_sector
),
wage_mean AS (SELECT country_code, year, avg(gross_wage) AS value FROM wage_feed GROUP BY country_code, year),
rd_events AS (
  SELECT country_code, list({'y': switch_year, 'f': factor} ORDER BY switch_year) AS ev
  FROM (SELECT DISTINCT country_code, switch_year, factor FROM redenominations)
  GROUP BY country_code
),
wage_red AS (
  SELECT w.country_code, w.year,
         CASE WHEN e.country_code IS NULL THEN w.value
              ELSE round(list_reduce(
                     list_prepend(w.value, list_transform(list_filter(e.ev, lambda x: w.year < x.y), lambda x: x.f)),
                     lambda a, b: a / b), 4) END AS value
  FROM wage_mean w LEFT JOIN rd_events e ON w.country_code = e.country_code
),
name_dim AS (
  SELECT iso3, coalesce(override_name, CASE WHEN m49 IS NOT NULL THEN m49_name END) AS name
  FROM country_codes
  WHERE coalesce(override_name, CASE WHEN m49 IS NOT NULL THEN m49_name END) IS NOT NULL
),
src AS (
  SELECT country_code, b.n AS country_name, year, b.v AS value, 'cpi' AS indicator_type, 'worldbank' AS source FROM wb_cpi
  UNION ALL SELECT country_code, country_name, year, value, 'food_cpi', 'faostat' FROM food_annual
  UNION ALL SELECT country_code, '', year, value, 'monthly_wage', 'ilostat' FROM wage_red
  UNION ALL SELECT country_code, country_name, year, housing_price_index, 'housing_price_index', 'bis' FROM bis
),
unified AS (
  SELECT s.country_code, coalesce(nullif(s.country_name, ''), d.name, '') AS country_name, s.year, s.value,
         s.indicator_type, s.source,
         round(CASE WHEN f.exchange_rate <> 0 THEN s.value / f.exchange_rate END, 4) AS value_usd
  FROM src s
  LEFT JOIN name_dim d ON s.country_code = d.iso3
  LEFT JOIN fx f ON s.country_code = f.country_code AND s.year = f.year
  WHERE length(s.country_code) = 3 AND s.value IS NOT NULL
),
kept AS (
  SELECT * FROM unified u
  WHERE NOT (u.indicator_type = 'monthly_wage' AND
             (SELECT count(*) FROM unified u2
              WHERE u2.country_code = u.country_code AND u2.indicator_type = 'monthly_wage') < 3)
),
panel AS (
  SELECT k.country_code, k.country_name, k.year, k.value,
         round(k.value / nullif(b.value, 0) * 100, 2) AS value_rebased,
         k.value_usd, k.indicator_type, k.source
  FROM kept k LEFT JOIN kept b
    ON b.country_code = k.country_code AND b.indicator_type = k.indicator_type AND b.year = 2016
),
scan AS (
  SELECT country_code, country_name, year, value, value_usd, indicator_type FROM panel WHERE value IS NOT NULL
),
directory AS (
  SELECT country_code, arg_min_null(country_name, {'i': indicator_type, 'y': year}) AS country_name
  FROM scan GROUP BY country_code
)
