WITH RECURSIVE $clusters
SELECT routes.* REPLACE (
        coalesce(s.cluster_id, source_airport_id) AS source_airport_id,
        coalesce(d.cluster_id, destination_airport_id) AS destination_airport_id
    ),
    nullif(s.airport_id, s.cluster_id) AS old_source_id,
    nullif(d.airport_id, d.cluster_id) AS old_destination_id
FROM routes
LEFT JOIN clusters s ON s.airport_id = routes.source_airport_id
LEFT JOIN clusters d ON d.airport_id = routes.destination_airport_id
