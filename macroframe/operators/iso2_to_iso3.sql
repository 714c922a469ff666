-- Reference result of iso2_to_iso3, for DuckDB over the landed tables.
WITH /*PANEL_CHAIN*/

SELECT r.ref_area, c.b.iso3 AS iso3, coalesce(c.b.name, c.b.iso3) AS name
FROM (SELECT DISTINCT ref_area FROM bis_price_rows) r
LEFT JOIN cc_iso2 c ON upper(regexp_replace(r.ref_area, '^\s+|\s+$', '', 'g')) = c.iso2
