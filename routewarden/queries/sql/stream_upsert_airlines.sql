WITH $delivered
SELECT * EXCLUDE (exported_at)
FROM (FROM airlines UNION ALL BY NAME FROM delivered_airlines)
WHERE airline_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY airline_id ORDER BY exported_at DESC NULLS LAST, line_id DESC NULLS LAST
)
