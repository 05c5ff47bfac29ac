WITH $delivered,
layouts (table_name, names, widths) AS (
    VALUES
        ('airports',
         ['airport_id', 'airport_name', 'city', 'country', 'iata', 'icao', 'latitude', 'longitude',
          'altitude', 'timezone', 'dst', 'tz_database_time_zone', 'airport_type', 'data_source'],
         [NULL, 150, 100, 100, 3, 4, NULL, NULL, NULL, NULL, 1, 50, 50, 100]),
        ('airlines',
         ['airline_id', 'airline_name', 'airline_alias', 'iata', 'icao', 'callsign', 'country',
          'active'],
         [NULL, 100, 100, 10, 10, 100, 100, 1]),
        ('routes',
         ['airline', 'airline_id', 'source_airport', 'source_airport_id', 'destination_airport',
          'destination_airport_id', 'codeshare', 'stops', 'equipment'],
         [10, NULL, 10, NULL, 10, NULL, 1, NULL, 100])
),
converted (table_name, line_id, typed) AS (
    SELECT 'airports', line_id, [UNPACK(COLUMNS(* EXCLUDE (line_id, exported_at))::VARCHAR)]
    FROM delivered_airports
    UNION ALL
    SELECT 'airlines', line_id, [UNPACK(COLUMNS(* EXCLUDE (line_id, exported_at))::VARCHAR)]
    FROM delivered_airlines
    UNION ALL
    SELECT 'routes', line_id, [UNPACK(COLUMNS(* EXCLUDE (line_id))::VARCHAR)]
    FROM delivered_routes
),
warnings AS (
    SELECT table_name, line_id, coalesce(names[i], '*') AS column_name, CASE
        WHEN i > len(names) THEN if(len(texts) >= i, 'extra_fields', NULL)
        WHEN i > len(texts) THEN 'missing_field'
        WHEN texts[i] IS NOT NULL AND typed[i] IS NULL THEN 'bad_number'
        WHEN length(texts[i]) > widths[i] THEN 'truncated'
    END AS warning
    FROM (
        SELECT *, unnest(generate_series(1, len(names) + 1)) AS i
        FROM line_texts JOIN layouts USING (table_name) JOIN converted USING (table_name, line_id)
    )
)
SELECT table_name, column_name, warning, count(*) AS line_count, min(line_id) AS first_line_id
FROM warnings
WHERE warning IS NOT NULL
GROUP BY ALL
