WITH $stored,
$summary
SELECT *, 'tables' AS report_source FROM summary
