WITH layout AS (
    SELECT 'airports' AS table_name, column_name, column_type FROM (DESCRIBE airports)
    UNION ALL SELECT 'airlines', column_name, column_type FROM (DESCRIBE airlines)
    UNION ALL SELECT 'routes', column_name, column_type FROM (DESCRIBE routes)
),
cells AS (
    SELECT 'airports' AS table_name, column_name, cell
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM airports) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airlines', column_name, cell
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM airlines) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'routes', column_name, cell
    FROM (SELECT [COLUMNS(*)::VARCHAR] FROM routes) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    count(cell) AS row_count,
    count(cell) - count(cell[1]) AS null_count,
    count(DISTINCT cell[1]) AS distinct_count,
    if(column_type = 'VARCHAR', count(*) FILTER (trim(cell[1], ' ') = ''), NULL) AS blank_count,
    if(column_type = 'VARCHAR', max(length(cell[1])), NULL)::INT AS max_length
FROM layout LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
