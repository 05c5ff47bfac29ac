SELECT airline_id, airline_name, count(*) AS route_count,
    list_unique(list(source_airport_id) || list(destination_airport_id))::BIGINT AS airport_count
FROM airlines JOIN routes USING (airline_id)
WHERE active IN ('N', 'n')
GROUP BY ALL
