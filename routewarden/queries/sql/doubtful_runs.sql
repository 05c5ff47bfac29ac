SELECT run_timestamp, problem, row_count, absent_types
FROM (
    SELECT run_timestamp,
        count(*) AS row_count,
        6 - count(DISTINCT anomaly_type) FILTER (anomaly_type IN (
            'missing_source_airports', 'missing_destination_airports', 'missing_airlines',
            'duplicate_routes', 'incomplete_routes', 'outlier_airports'
        )) AS absent_types,
        CASE
            WHEN count(DISTINCT (anomaly_type, anomaly_count)) > count(DISTINCT anomaly_type)
                THEN 'conflicting'
            WHEN absent_types > 0 THEN 'partial'
            WHEN row_count > count(DISTINCT anomaly_type) THEN 'repeated'
        END AS problem
    FROM validation_history
    GROUP BY run_timestamp
)
WHERE problem IS NOT NULL
