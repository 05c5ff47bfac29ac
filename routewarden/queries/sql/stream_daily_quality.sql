WITH $delivered_against_stored
SELECT make_timestamp(epoch_us(exported_at))::DATE AS export_day,
    count(*) AS route_count,
    count(*) FILTER (missing_source) AS missing_source_count,
    count(*) FILTER (missing_destination) AS missing_destination_count,
    count(*) FILTER (missing_airline) AS missing_airline_count,
    count(*) FILTER (is_incomplete) AS incomplete_count
FROM flagged JOIN route_lines USING (line_id)
GROUP BY ALL
