-- Each requisition header with the latest approval step time over all its lines.
SELECT h.SEQAPROCAB,
       (SELECT max(s.fechaModi) FROM comaproreqdet l JOIN niveles s ON s.SEQAPRODET = l.SEQAPRODET
        WHERE l.SEQAPROCAB = h.SEQAPROCAB) AS last_step_at
FROM comaproreqcab h
