-- Requisition lines with the approval step they point at.
SELECT l.SEQAPRODET, l.codnivel, CAST(coalesce(s.usuario, 0) AS BIGINT) AS IdDimPersonalBandeja, s.Estado
FROM comaproreqdet l
JOIN niveles s ON s.SEQAPRODET = l.SEQAPRODET AND s.codnivel = l.codnivel
