SELECT * REPLACE (
    nullif(airport_name, '') AS airport_name,
    nullif(city, '') AS city,
    nullif(country, '') AS country,
    nullif(iata, '') AS iata,
    nullif(icao, '') AS icao,
    nullif(dst, '') AS dst,
    nullif(tz_database_time_zone, '') AS tz_database_time_zone,
    nullif(airport_type, '') AS airport_type,
    nullif(data_source, '') AS data_source
)
FROM airports
