WITH $located,
flights AS (
    SELECT route_id,
        unnest(list_distinct(string_split(
            translate(equipment, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ' '
        ))) AS aircraft_type,
        2 * 6371 * asin(least(1, sqrt(
            sin((d.north - s.north) / 2) ^ 2
            + cos(s.north) * cos(d.north) * sin((d.east - s.east) / 2) ^ 2
        ))) AS distance_km
    FROM routes
    JOIN located s ON s.airport_id = source_airport_id
    JOIN located d ON d.airport_id = destination_airport_id
)
SELECT *,
    avg(distance_km) OVER same_type AS avg_km,
    stddev_pop(distance_km) OVER same_type AS std_km
FROM flights
WHERE aircraft_type <> ''
WINDOW same_type AS (PARTITION BY aircraft_type)
QUALIFY abs(distance_km - avg_km) > 2 * std_km + 0.001
