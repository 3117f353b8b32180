-- Products ranked by issue lines of the twelve months before 2026-06-15, with the lines ranked before them.
WITH issues AS (
    SELECT upper(rtrim(d.Y10001)) AS code, count(*) AS issue_lines
    FROM de10 d JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
    WHERE upper(rtrim(n.Y10004)) = 'S' AND d.FCHMOV >= TIMESTAMP '2025-06-15' AND d.FCHMOV < TIMESTAMP '2026-06-15'
    GROUP BY 1),
ranked AS (
    SELECT p.SEQMA04, p.Y04001, coalesce(i.issue_lines, 0) AS issue_lines,
           coalesce(sum(i.issue_lines) OVER (ORDER BY coalesce(i.issue_lines, 0) DESC, p.SEQMA04
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lines_ahead,
           sum(i.issue_lines) OVER () AS total
    FROM ma04 p LEFT JOIN issues i ON i.code = upper(rtrim(p.Y04001)))
SELECT SEQMA04, Y04001, issue_lines, CAST(lines_ahead AS BIGINT) AS lines_ahead,
       CASE WHEN issue_lines = 0 THEN 'C' WHEN 100 * lines_ahead < 80 * total THEN 'A'
            WHEN 100 * lines_ahead < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
