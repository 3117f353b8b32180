-- Rows the movement-line load must report.
SELECT 'de10' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded FROM de10
