-- Reference result of ilo_sector_wages, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, sector, year, gross_wage, is_fallback FROM (
  SELECT country_code, classif1 AS sector, year,
         coalesce(avg(v) FILTER (WHERE sex = 'SEX_T'),
                  (avg(v) FILTER (WHERE sex = 'SEX_M') + avg(v) FILTER (WHERE sex = 'SEX_F')) / 2) AS gross_wage,
         avg(v) FILTER (WHERE sex = 'SEX_T') IS NULL AS is_fallback
  FROM ilo_s_parsed
  WHERE classif2 = 'CUR_TYPE_LCU' AND sex IN ('SEX_T', 'SEX_M', 'SEX_F')
  GROUP BY country_code, classif1, year
) WHERE gross_wage IS NOT NULL
