WITH $stored,
$summary
SELECT 'anomaly_summary' AS chart,
    (row_number() OVER (ORDER BY anomaly_count, anomaly_type))::INT AS bar_no,
    anomaly_type AS bar_label, anomaly_count AS bar_value
FROM summary
UNION ALL
SELECT 'top_airlines',
    (row_number() OVER (ORDER BY count(*) DESC, airline_id NULLS LAST))::INT AS bar_no,
    airline_id::VARCHAR, count(*)
FROM routes
GROUP BY airline_id
QUALIFY bar_no <= 10
