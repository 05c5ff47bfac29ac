WITH $first_load
SELECT table_name,
    count(line_id) AS line_count,
    count(*) FILTER (reason = 'blank') AS blank_count,
    count(*) FILTER (reason <> 'blank') AS rejected_count,
    count(line_id) FILTER (reason IS NULL) AS row_count
FROM (VALUES ('airports'), ('airlines'), ('routes')) AS stored (table_name)
LEFT JOIN verdicts USING (table_name)
GROUP BY ALL
