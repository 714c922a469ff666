-- Reference result of gender_pay_gap, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/
,
surveys AS (
  SELECT country_code, classif1 AS sector, year, source,
         avg(v) FILTER (WHERE sex = 'SEX_M') AS men, avg(v) FILTER (WHERE sex = 'SEX_F') AS women
  FROM ilo_s_parsed WHERE classif2 = 'CUR_TYPE_LCU'
  GROUP BY ALL
)
SELECT country_code, sector, year, avg((men - women) / men * 100) AS gap_pct, count(*) AS surveys
FROM surveys WHERE men > 0 AND women IS NOT NULL
GROUP BY country_code, sector, year
