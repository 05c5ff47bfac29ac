WITH $delivered
SELECT file_name, line_no, delivered_routes.* EXCLUDE (line_id)
FROM route_lines JOIN delivered_routes USING (line_id)
QUALIFY row_number() OVER (PARTITION BY file_name, line_no, raw_line) = 1
