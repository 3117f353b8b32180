-- Movement lines from 2026 on, five columns.
SELECT IdDetGuia, IdCabGuia, FCHMOV, Y10001, Y10079 FROM de10 WHERE FCHMOV >= TIMESTAMP '2026-01-01'
