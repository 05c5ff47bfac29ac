WITH $stored,
$summary
SELECT anomaly_type AS check_name, anomaly_count AS row_count, NULL::VARCHAR AS error_text
FROM summary
WHERE anomaly_type <> 'outlier_airports'
