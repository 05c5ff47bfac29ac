WITH $delivered
SELECT line_id, texts[1] AS airport_id, texts[2] AS airport_name, texts[3] AS city,
    texts[4] AS country, texts[5] AS iata, texts[6] AS icao, texts[7] AS latitude,
    texts[8] AS longitude, texts[9] AS altitude, texts[10] AS timezone, texts[11] AS dst,
    texts[12] AS tz_database_time_zone, texts[13] AS airport_type, texts[14] AS data_source
FROM line_texts
WHERE table_name = 'airports'
