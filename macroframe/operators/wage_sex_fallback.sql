-- Reference result of wage_sex_fallback, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT country_code, year, gross_wage, is_fallback FROM wage_sector
