WITH $links
SELECT parent_table, code_kind, code,
    count(*) AS holder_count, min(ref_id) AS lowest_id, max(ref_id) AS highest_id
FROM (UNPIVOT coded_parents ON iata, icao INTO NAME code_kind VALUE code)
GROUP BY ALL
HAVING holder_count > 1
