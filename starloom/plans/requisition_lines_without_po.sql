-- Requisition lines that no purchase-order line serves.
SELECT l.SEQAPRODET, l.SEQAPROCAB, l.CANTPED
FROM comaproreqdet l
WHERE NOT EXISTS (SELECT 1 FROM de20 p WHERE p.SEQAPRODET = l.SEQAPRODET)
