WITH $links
SELECT route_id, ref_kind, ref_id, ref_code, if(ref_id IS NULL, 'null_id', 'unknown_id') AS problem
FROM links ANTI JOIN parents USING (parent_table, ref_id)
