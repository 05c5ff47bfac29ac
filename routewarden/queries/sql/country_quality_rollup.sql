WITH $stored,
$flagged
SELECT
    CASE grouping(country, source_airport_id)
        WHEN 0 THEN 'airport' WHEN 1 THEN 'country' ELSE 'total'
    END AS row_level,
    country, source_airport_id,
    count(*) AS route_count,
    count(*) FILTER (missing_destination) AS missing_destination_count,
    count(*) FILTER (missing_airline) AS missing_airline_count,
    count(*) FILTER (is_second_copy) AS duplicate_key_count
FROM flagged LEFT JOIN airports ON airport_id = source_airport_id
GROUP BY ROLLUP (country, source_airport_id)
