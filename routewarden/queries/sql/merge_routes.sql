-- New route IDs keep the gaps between the line IDs, unless those are vast.
WITH $delivered,
added AS (
    SELECT *
    FROM delivered_routes d
    ANTI JOIN routes r
        ON r.airline_id IS NOT DISTINCT FROM d.airline_id
        AND r.source_airport_id IS NOT DISTINCT FROM d.source_airport_id
        AND r.destination_airport_id IS NOT DISTINCT FROM d.destination_airport_id
    QUALIFY line_id = min(line_id) OVER (
        PARTITION BY d.airline_id, d.source_airport_id, d.destination_airport_id
    )
),
placed AS (
    SELECT *,
        (SELECT greatest(max(route_id), 0) FROM routes) AS stored_id,
        (SELECT max(line_id)::HUGEINT - min(line_id) FROM route_lines) AS span,
        line_id::HUGEINT - (SELECT min(line_id) FROM route_lines) + 1 AS with_gaps,
        row_number() OVER (ORDER BY line_id) AS without_gaps
    FROM added
)
SELECT line_id,
    (stored_id + if(span < (2 ^ 63 - stored_id) / 1024, with_gaps, without_gaps))::BIGINT
        AS route_id,
    * EXCLUDE (line_id, stored_id, span, with_gaps, without_gaps)
FROM placed
