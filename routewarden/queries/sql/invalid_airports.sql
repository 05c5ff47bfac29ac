WITH tested AS (
    SELECT airport_id,
        coalesce(trim(airport_name, ' '), '') = '' AS missing_name,
        latitude IS NULL OR longitude IS NULL AS missing_position,
        latitude = 0 AND longitude = 0 AS zero_position,
        abs(latitude) > 90 AS bad_latitude,
        abs(longitude) > 180 AS bad_longitude,
        timezone < -12 OR timezone > 14 AS bad_timezone,
        NOT regexp_full_match(iata, '([A-Z0-9]{3})?') AS bad_iata,
        NOT regexp_full_match(icao, '([A-Z0-9]{4})?') AS bad_icao
    FROM airports
)
SELECT airport_id, problem
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (airport_id)) INTO NAME problem VALUE applies)
WHERE applies
