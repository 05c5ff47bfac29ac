WITH runs AS (
    SELECT anomaly_type, run_timestamp, max(anomaly_count) AS anomaly_count
    FROM validation_history
    GROUP BY ALL
),
compared AS (
    SELECT *,
        anomaly_count - lag(anomaly_count) OVER (PARTITION BY anomaly_type ORDER BY run_timestamp)
            AS count_change,
        (count(*) OVER recent)::HUGEINT AS n,
        sum(anomaly_count) OVER recent AS s,
        sum(anomaly_count::HUGEINT * anomaly_count) OVER recent AS q
    FROM runs
    WINDOW recent AS (
        PARTITION BY anomaly_type ORDER BY run_timestamp ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
    )
)
SELECT * EXCLUDE (n, s, q),
    if(n = 30, (n * anomaly_count - s) * (n * anomaly_count - s) > 4 * (n * q - s * s), NULL)
        AS is_unusual
FROM compared
