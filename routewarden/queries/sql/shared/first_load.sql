$delivered,
$known_from_files,
key_problems AS (
    SELECT table_name, line_id, CASE
        WHEN id IS NULL THEN 'null_key'
        WHEN line_id > min(line_id) OVER (PARTITION BY table_name, id) THEN 'duplicate_key'
    END AS problem
    FROM (
        SELECT 'airports' AS table_name, line_id, airport_id AS id FROM delivered_airports
        UNION ALL SELECT 'airlines', line_id, airline_id FROM delivered_airlines
    )
    UNION ALL
    SELECT 'routes', line_id, CASE
        WHEN airline_id IS NOT NULL AND airline_id NOT IN (FROM known_airlines)
            THEN 'unknown_airline'
        WHEN source_airport_id IS NOT NULL AND source_airport_id NOT IN (FROM known_airports)
            THEN 'unknown_source_airport'
        WHEN destination_airport_id IS NOT NULL
            AND destination_airport_id NOT IN (FROM known_airports)
            THEN 'unknown_destination_airport'
    END
    FROM delivered_routes
),
verdicts AS (
    SELECT table_name, line_id, file_name, line_no, coalesce(defect, problem) AS reason, raw_line
    FROM checked_lines LEFT JOIN key_problems USING (table_name, line_id)
)
