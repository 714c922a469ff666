-- Reference result of country_name_dim, for DuckDB over the landed tables.
SELECT iso3, coalesce(override_name, CASE WHEN m49 IS NOT NULL THEN m49_name END) AS name
FROM country_codes
WHERE coalesce(override_name, CASE WHEN m49 IS NOT NULL THEN m49_name END) IS NOT NULL
