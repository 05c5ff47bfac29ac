WITH $stored,
$summary,
verdicts AS (
    SELECT route_id, last(is_error ORDER BY reviewed_at, review_id) AS is_wrong
    FROM route_reviews
    WHERE is_error IS NOT NULL
    GROUP BY ALL
),
reviewed AS (
    SELECT is_wrong, missing_source, missing_destination, missing_airline, is_incomplete,
        copies > 1 AS is_duplicate, is_outlier AS outlier_source
    FROM flagged
    JOIN verdicts USING (route_id)
    JOIN judged ON judged.source_airport_id IS NOT DISTINCT FROM flagged.source_airport_id
)
SELECT check_flag,
    count(*) FILTER (is_flagged) AS reviewed_count,
    count(*) FILTER (is_flagged AND is_wrong) AS confirmed_count,
    confirmed_count / nullif(reviewed_count, 0) AS "precision",
    confirmed_count / nullif(count(*) FILTER (is_wrong), 0) AS recall
FROM (UNPIVOT reviewed ON COLUMNS(* EXCLUDE (is_wrong)) INTO NAME check_flag VALUE is_flagged)
GROUP BY check_flag
