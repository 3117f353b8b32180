-- Movement lines reduced to four renamed columns.
SELECT IdDetGuia AS movement_line_id, FCHMOV AS moved_at, Y10001 AS product_code, Y10079 AS quantity
FROM de10
