WITH $links,
unknown_links AS (
    SELECT *, count(code) OVER (PARTITION BY parent_table, ref_id, code) AS mentions
    FROM coded_links ANTI JOIN parents USING (parent_table, ref_id)
    WHERE ref_id IS NOT NULL
)
SELECT parent_table, ref_id AS missing_id, count(DISTINCT route_id) AS route_count,
    first(code ORDER BY mentions DESC, code) AS usual_code
FROM unknown_links
GROUP BY ALL
