-- Received quantity of every order line, recomputed for over-received lines of recent goods orders.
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
    GROUP BY t.SEQLIQ),
elig AS (
    SELECT DISTINCT l.Y20005
    FROM de20 l JOIN ca20 h ON h.Y20005 = l.id_oc
    WHERE l.RECIBIDO > l.Y20084 AND upper(rtrim(h.Y20004)) = 'P'
      AND coalesce(h.fecha_emi_oc, h.Y20006) >= TIMESTAMP '2024-01-01'),
pol AS (
    SELECT l.Y20005, l.id_oc, l.SEQAPRODET, l.Y20001, l.FCHENTREGA, l.Estado, l.Y20084,
           CAST(CASE WHEN e.Y20005 IS NOT NULL
                     THEN abs(coalesce(c.received, 0) - (coalesce(c.returned, 0) - coalesce(r.replaced, 0)))
                     ELSE l.RECIBIDO END AS DECIMAL(18,2)) AS RECIBIDO,
           l.CantDevolucion, l.Y20082, l.afectoigv, l.tipo_igv_d20
    FROM de20 l
    LEFT JOIN elig e ON e.Y20005 = l.Y20005
    LEFT JOIN direct c ON c.po_line = l.Y20005
    LEFT JOIN repl r ON r.po_line = l.Y20005)
SELECT Y20005, RECIBIDO FROM pol
