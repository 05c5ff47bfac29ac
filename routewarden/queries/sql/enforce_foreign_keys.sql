WITH $stored,
$flagged
SELECT route_id, NOT (bad_airline OR bad_source OR bad_destination) AS accepted,
    bad_airline, bad_source, bad_destination
FROM flagged
