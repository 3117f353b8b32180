-- Inbox entry and exit day per requisition line, ignoring the system account.
SELECT SEQAPRODET,
           CAST(min(CASE WHEN Nivel = 3 THEN fechaModi END) AS DATE) AS FechaIngresoBandeja,
           CAST(max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) AS DATE) AS FechaSalidaBandeja
    FROM niveles
    WHERE usuario IS NOT NULL AND usuario <> 6106
    GROUP BY SEQAPRODET
    HAVING min(CASE WHEN Nivel = 3 THEN fechaModi END) IS NOT NULL
        OR max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) IS NOT NULL
