-- New route IDs keep the gaps between the IDs of the lines judged together, unless those are vast.
WITH $delivered,
first_verdicts AS (
    WITH checked_routes AS (FROM delivered_routes),
    known_airports AS (SELECT airport_id FROM airports),
    known_airlines AS (SELECT airline_id FROM airlines),
    $reasons
    FROM reasons
),
final_verdicts AS (
    WITH checked_routes AS (FROM delivered_routes),
    $known_from_both,
    $reasons
    FROM reasons
),
judged_lines AS (
    SELECT 1 AS pass, line_id FROM route_lines
    UNION ALL SELECT 2, line_id FROM first_verdicts WHERE reason IS NOT NULL
    UNION ALL SELECT 2, line_id FROM checked_lines WHERE table_name = 'routes' AND defect = 'bad_quoting'
),
placed AS (
    SELECT pass, line_id,
        line_id::HUGEINT - min(line_id) OVER (PARTITION BY pass) + 1 AS with_gaps,
        row_number() OVER (PARTITION BY pass ORDER BY line_id) AS without_gaps
    FROM judged_lines
),
steps AS (
    SELECT pass, line_id,
        if(max(with_gaps) OVER (PARTITION BY pass) < 2 ^ 52, with_gaps, without_gaps)::BIGINT AS step
    FROM placed
),
highest AS (
    SELECT (SELECT greatest(max(route_id), 0) FROM routes) + coalesce(max(step), 0) AS stored_id
    FROM steps JOIN first_verdicts USING (line_id)
    WHERE pass = 1 AND reason IS NULL
)
SELECT line_id, earlier.airline_id, earlier.source_airport_id, earlier.destination_airport_id,
    earlier.reason AS first_reason, later.reason AS final_reason,
    if(later.reason IS NULL, (FROM highest) + step, NULL) AS route_id
FROM first_verdicts earlier
JOIN final_verdicts later USING (line_id)
JOIN steps USING (line_id)
WHERE pass = 2
