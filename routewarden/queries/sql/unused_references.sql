SELECT 'airports' AS parent_table, airport_id AS parent_id, airport_name AS parent_name, country
FROM airports
ANTI JOIN routes AS leaving ON leaving.source_airport_id = airport_id
ANTI JOIN routes AS arriving ON arriving.destination_airport_id = airport_id
UNION ALL
SELECT 'airlines', airline_id, airline_name, country
FROM airlines ANTI JOIN routes USING (airline_id)
