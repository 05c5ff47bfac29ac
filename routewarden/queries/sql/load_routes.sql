-- Route IDs keep the gaps between the line IDs, unless those are vast.
WITH $delivered,
placed AS (
    SELECT line_id,
        line_id::HUGEINT - min(line_id) OVER () + 1 AS with_gaps,
        row_number() OVER (ORDER BY line_id) AS without_gaps
    FROM route_lines
),
numbered AS (
    SELECT line_id, if(max(with_gaps) OVER () < 2 ^ 53, with_gaps, without_gaps)::BIGINT AS route_id
    FROM placed
)
SELECT * FROM numbered JOIN delivered_routes USING (line_id)
