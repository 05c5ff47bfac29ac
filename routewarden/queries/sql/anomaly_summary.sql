WITH $stored,
$summary
SELECT * FROM summary
