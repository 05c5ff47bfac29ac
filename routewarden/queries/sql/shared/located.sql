located AS (
    SELECT airport_id, country,
        radians(latitude::DOUBLE) AS north, radians(longitude::DOUBLE) AS east
    FROM airports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
)
