all_lines AS (
    SELECT *, regexp_replace(raw_line, '\r\z', '') AS line
    FROM (
        SELECT 'airports' AS table_name, * FROM airport_lines
        UNION ALL SELECT 'airlines', * FROM airline_lines
        UNION ALL SELECT 'routes', * FROM route_lines
    )
),
checked_lines AS (
    SELECT *, CASE
        WHEN trim(line, ' ') = '' THEN 'blank'
        WHEN NOT regexp_full_match(line || ',', '(("([^"\\]|""|\\+[^\\])*"|[^",]*),)*')
            THEN 'bad_quoting'
    END AS defect
    FROM all_lines
),
line_texts AS (
    SELECT *, [
        nullif(nullif(if(f[1] = '"', regexp_replace(f[2:-2], '""|\\"', '"', 'g'), f), ''), '\N')
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"\\]|""|\\+[^\\])*"|[^",]*),', 1)
    ] AS texts
    FROM checked_lines
    WHERE defect IS NULL
),
line_numbers AS (
    SELECT *, [
        if(regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
           try_cast(trim(t) AS DECIMAL(38, 18)), NULL)
        FOR t IN texts
    ] AS numbers
    FROM line_texts
),
line_fields AS (
    SELECT *, [if(n = trunc(n), try_cast(n AS BIGINT), NULL) FOR n IN numbers] AS integers
    FROM line_numbers
),
delivered_airports AS (
    SELECT line_id, exported_at,
        integers[1] AS airport_id, left(texts[2], 150) AS airport_name,
        left(texts[3], 100) AS city, left(texts[4], 100) AS country,
        rtrim(left(texts[5], 3), ' ') AS iata, rtrim(left(texts[6], 4), ' ') AS icao,
        try_cast(round(numbers[7], 6) AS DECIMAL(10, 6)) AS latitude,
        try_cast(round(numbers[8], 6) AS DECIMAL(10, 6)) AS longitude,
        try_cast(integers[9] AS INT) AS altitude,
        try_cast(round(numbers[10], 1) AS DECIMAL(4, 1)) AS timezone,
        rtrim(left(texts[11], 1), ' ') AS dst, left(texts[12], 50) AS tz_database_time_zone,
        left(texts[13], 50) AS airport_type, left(texts[14], 100) AS data_source
    FROM line_fields
    WHERE table_name = 'airports'
),
delivered_airlines AS (
    SELECT line_id, exported_at,
        integers[1] AS airline_id, left(texts[2], 100) AS airline_name,
        left(texts[3], 100) AS airline_alias, left(texts[4], 10) AS iata,
        left(texts[5], 10) AS icao, left(texts[6], 100) AS callsign,
        left(texts[7], 100) AS country, rtrim(left(texts[8], 1), ' ') AS active
    FROM line_fields
    WHERE table_name = 'airlines'
),
delivered_routes AS (
    SELECT line_id,
        left(texts[1], 10) AS airline, integers[2] AS airline_id,
        left(texts[3], 10) AS source_airport, integers[4] AS source_airport_id,
        left(texts[5], 10) AS destination_airport, integers[6] AS destination_airport_id,
        rtrim(left(texts[7], 1), ' ') AS codeshare, try_cast(integers[8] AS INT) AS stops,
        left(texts[9], 100) AS equipment
    FROM line_fields
    WHERE table_name = 'routes'
)
