SELECT anomaly_type, anomaly_count
FROM validation_history
WHERE run_timestamp = (SELECT max(run_timestamp) FROM validation_history)
