-- The latest step of every requisition line before each month's end, counted by level and status.
WITH steps AS (SELECT DISTINCT SEQAPRODET, codnivel, Nivel, Estado, fechaModi FROM niveles WHERE fechaModi IS NOT NULL),
months AS (
    SELECT CAST(unnest(range(date_trunc('month', min(fechaModi)), max(fechaModi) + INTERVAL 1 MICROSECOND, INTERVAL 1 MONTH))
                + INTERVAL 1 MONTH AS TIMESTAMP) AS midnight
    FROM steps),
states AS (
    SELECT m.midnight, s.*
    FROM months m JOIN steps s ON s.fechaModi < m.midnight
    QUALIFY row_number() OVER (PARTITION BY m.midnight, s.SEQAPRODET ORDER BY s.fechaModi DESC, s.codnivel DESC) = 1)
SELECT CAST(midnight - INTERVAL 1 DAY AS DATE) AS month_end, Nivel, Estado, count(*) AS lines, min(fechaModi) AS oldest_step
FROM states
GROUP BY midnight, Nivel, Estado
