WITH $delivered,
newest AS (
    SELECT * EXCLUDE (line_id, exported_at)
    FROM delivered_airports
    WHERE airport_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY airport_id ORDER BY exported_at DESC NULLS LAST, line_id DESC
    )
),
changed AS (FROM newest EXCEPT FROM airports)
SELECT *, if(airport_id IN (SELECT airport_id FROM airports), 'updated', 'inserted') AS merge_action
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM airports ANTI JOIN changed USING (airport_id)
