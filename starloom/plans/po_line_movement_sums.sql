-- Received, returned and replaced quantities per purchase-order line.
WITH notes AS (SELECT IdCabGuia, upper(rtrim(Y10004)) AS dir, Y10075 AS reason FROM ca10),
mv AS (SELECT d.*, n.dir, n.reason FROM de10 d JOIN notes n ON n.IdCabGuia = d.IdCabGuia),
direct AS (
    SELECT SEQLIQ AS po_line,
           sum(CASE WHEN dir = 'I' AND reason = 1 THEN Y10079 END) AS received,
           sum(CASE WHEN dir = 'S' AND reason = 9 THEN Y10079 END) AS returned
    FROM mv GROUP BY SEQLIQ),
repl AS (
    SELECT t.SEQLIQ AS po_line, sum(m.Y10079) AS replaced
    FROM mv m JOIN de10 t ON t.IdDetGuia = m.IdDetGuiaExt
    WHERE m.dir = 'I' AND m.reason = 9
    GROUP BY t.SEQLIQ)
SELECT l.Y20005,
       CAST(coalesce(c.received, 0) AS DECIMAL(18,2)) AS received,
       CAST(coalesce(c.returned, 0) AS DECIMAL(18,2)) AS returned,
       CAST(coalesce(r.replaced, 0) AS DECIMAL(18,2)) AS replaced
FROM de20 l
LEFT JOIN direct c ON c.po_line = l.Y20005
LEFT JOIN repl r ON r.po_line = l.Y20005
