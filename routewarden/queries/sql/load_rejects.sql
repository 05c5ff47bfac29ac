WITH $first_load
SELECT * FROM verdicts WHERE reason <> 'blank'
