WITH $delivered
SELECT line_id, texts[1] AS airline, texts[2] AS airline_id,
    texts[3] AS source_airport, texts[4] AS source_airport_id,
    texts[5] AS destination_airport, texts[6] AS destination_airport_id,
    texts[7] AS codeshare, texts[8] AS stops, texts[9] AS equipment
FROM line_texts
WHERE table_name = 'routes'
