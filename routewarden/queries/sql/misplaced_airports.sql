WITH compared AS (
    SELECT *,
        abs((timezone * 15 - longitude + 540) % 360 - 180) AS degrees_off,
        abs((timezone * 15 - latitude + 540) % 360 - 180) AS degrees_off_if_swapped
    FROM airports
    WHERE timezone BETWEEN -12 AND 14
        AND abs(latitude) <= 180 AND abs(longitude) <= 180
        AND (abs(latitude) <= 90 OR abs(longitude) <= 90)
        AND (latitude <> 0 OR longitude <> 0)
)
SELECT airport_id, latitude, longitude, timezone, degrees_off::DOUBLE / 15 AS hours_off,
    abs(longitude) <= 90 AND degrees_off_if_swapped <= 52.5 AS looks_swapped
FROM compared
WHERE degrees_off > 52.5
