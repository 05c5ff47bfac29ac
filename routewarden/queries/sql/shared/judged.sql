-- Needs counts, with the column total_routes.
judged AS (
    SELECT * EXCLUDE (n, s, q),
        (n * total_routes - s) * (n * total_routes - s) > 4 * (n * q - s * s) AS is_outlier
    FROM (
        SELECT *,
            avg(total_routes) OVER () AS avg_routes,
            stddev_pop(total_routes) OVER () AS std_routes,
            (count(*) OVER ())::HUGEINT AS n,
            sum(total_routes) OVER () AS s,
            sum(total_routes::HUGEINT * total_routes) OVER () AS q
        FROM counts
    )
)
