links AS (
    SELECT route_id, 'airline' AS ref_kind, 'airlines' AS parent_table,
        airline_id AS ref_id, airline AS ref_code
    FROM routes
    UNION ALL
    SELECT route_id, 'source_airport', 'airports', source_airport_id, source_airport
    FROM routes
    UNION ALL
    SELECT route_id, 'destination_airport', 'airports', destination_airport_id, destination_airport
    FROM routes
),
parents AS (
    SELECT 'airports' AS parent_table, airport_id AS ref_id, iata, icao FROM airports
    UNION ALL SELECT 'airlines', airline_id, iata, icao FROM airlines
),
coded_links AS (
    SELECT *, nullif(translate(
        trim(ref_code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '') AS code
    FROM links
),
coded_parents AS (
    SELECT parent_table, ref_id, nullif(translate(
        trim(COLUMNS('iata|icao'), ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ), '')
    FROM parents
)
