WITH $links
SELECT route_id, ref_kind, ref_id, code AS route_code, iata AS parent_iata, icao AS parent_icao
FROM coded_links JOIN coded_parents USING (parent_table, ref_id)
WHERE code IS NOT NULL AND code IS DISTINCT FROM iata AND code IS DISTINCT FROM icao
