SELECT 'airports' AS table_name, (row_number() OVER ())::INT AS column_no, column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM airports) AS row_count
FROM (DESCRIBE airports)
UNION ALL
SELECT 'airlines' AS table_name, (row_number() OVER ())::INT AS column_no, column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM airlines) AS row_count
FROM (DESCRIBE airlines)
UNION ALL
SELECT 'routes' AS table_name, (row_number() OVER ())::INT AS column_no, column_name,
    replace(replace(lower(column_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM routes) AS row_count
FROM (DESCRIBE routes)
