-- Inbox dates of each line x order line pair, shown only for flows 4, 18 and 20.
WITH inbox AS (
    SELECT SEQAPRODET,
           CAST(min(CASE WHEN Nivel = 3 THEN fechaModi END) AS DATE) AS FechaIngresoBandeja,
           CAST(max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) AS DATE) AS FechaSalidaBandeja
    FROM niveles
    WHERE usuario IS NOT NULL AND usuario <> 6106
    GROUP BY SEQAPRODET
    HAVING min(CASE WHEN Nivel = 3 THEN fechaModi END) IS NOT NULL
        OR max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) IS NOT NULL)
SELECT l.SEQAPRODET, p.Y20005 AS po_line,
       CASE WHEN coalesce(po.PROCESOO, h.PROCESOR) IN (4, 18, 20) THEN i.FechaIngresoBandeja END AS FechaIngresoBandeja,
       CASE WHEN coalesce(po.PROCESOO, h.PROCESOR) IN (4, 18, 20) THEN i.FechaSalidaBandeja END AS FechaSalidaBandeja
FROM comaproreqdet l
LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
LEFT JOIN ca20 po ON po.SEQAPROCAB = l.SEQAPROCAB AND po.Y20005 = p.id_oc
JOIN comaproreqcab h ON h.SEQAPROCAB = l.SEQAPROCAB
LEFT JOIN inbox i ON i.SEQAPRODET = l.SEQAPRODET
