WITH $stored,
$flagged
SELECT airline_id, NOT missing_airline AS is_known, airline_name,
    count(*) AS route_count,
    count(*) FILTER (missing_source) AS missing_source_count,
    count(*) FILTER (missing_destination) AS missing_destination_count,
    count(*) FILTER (is_incomplete) AS incomplete_count,
    count(*) FILTER (is_second_copy) AS duplicate_key_count,
    avg((NOT (missing_source OR missing_destination OR missing_airline) AND copies = 1)::INT)
        AS clean_share
FROM flagged LEFT JOIN airlines USING (airline_id)
GROUP BY ALL
