WITH $delivered
SELECT line_id, texts[1] AS airline_id, texts[2] AS airline_name, texts[3] AS airline_alias,
    texts[4] AS iata, texts[5] AS icao, texts[6] AS callsign, texts[7] AS country,
    texts[8] AS active
FROM line_texts
WHERE table_name = 'airlines'
