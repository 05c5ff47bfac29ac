WITH RECURSIVE $clusters,
$repairs,
mended_links AS (
    SELECT route_id, ref_kind, coalesce(cluster_id, new_id, ref_id) AS id,
        new_id IS NOT NULL AS repaired, coalesce(cluster_id <> airport_id, false) AS redirected
    FROM links
    LEFT JOIN repairs USING (route_id, ref_kind)
    LEFT JOIN clusters ON airport_id = if(ref_kind = 'airline', NULL, coalesce(new_id, ref_id))
),
checked_routes AS (
    SELECT route_id,
        max(id) FILTER (ref_kind = 'airline') AS airline_id,
        max(id) FILTER (ref_kind = 'source_airport') AS source_airport_id,
        max(id) FILTER (ref_kind = 'destination_airport') AS destination_airport_id,
        bool_or(repaired) AS was_repaired, bool_or(redirected) AS was_redirected
    FROM mended_links
    GROUP BY route_id
),
known_airports AS (SELECT airport_id FROM airports),
known_airlines AS (SELECT airline_id FROM airlines),
$flagged
SELECT route_id, airline_id, source_airport_id, destination_airport_id, was_repaired, was_redirected,
    CASE
        WHEN is_incomplete THEN 'incomplete'
        WHEN bad_airline OR bad_source OR bad_destination THEN 'unknown_reference'
        WHEN route_id > min(route_id) OVER (
            PARTITION BY airline_id, source_airport_id, destination_airport_id
        ) THEN 'duplicate'
        ELSE 'published'
    END AS outcome
FROM flagged
