WITH $delivered_against_stored
SELECT file_name,
    count(*) AS line_count,
    count(*) - count(DISTINCT line_no) AS resent_count,
    count(*) FILTER (defect = 'bad_quoting') AS bad_quoting_count,
    count(*) FILTER (defect IS NULL) AS route_count,
    count(*) FILTER (is_incomplete) AS incomplete_count,
    count(*) FILTER (bad_airline OR bad_source OR bad_destination) AS unknown_reference_count
FROM checked_lines LEFT JOIN flagged USING (line_id)
WHERE table_name = 'routes'
GROUP BY ALL
