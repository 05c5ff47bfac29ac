$links,
holders AS (
    SELECT parent_table, iata AS code, ref_id AS holder FROM coded_parents
    UNION SELECT parent_table, icao, ref_id FROM coded_parents
),
repairs AS (
    SELECT route_id, ref_kind, ref_id AS old_id,
        if(count(holder) = 1, min(holder), NULL) AS new_id,
        CASE count(holder) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END
            AS outcome
    FROM coded_links
    ANTI JOIN parents USING (parent_table, ref_id)
    LEFT JOIN holders USING (parent_table, code)
    GROUP BY route_id, ref_kind, ref_id
)
