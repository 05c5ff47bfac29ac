WITH $stored,
$summary
SELECT * FROM validation_history
UNION ALL
SELECT *, '2024-01-02 03:04:05', '20240102T030405Z' FROM summary
