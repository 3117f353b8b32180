-- Exchange rates of the same calendar day as each header's quotation (else edit) time.
SELECT h.SEQAPROCAB, CAST(r.Y50C66 AS DECIMAL(18,4)) AS TipoCambio
FROM comaproreqcab h
LEFT JOIN ma50 r ON CAST(r.Y50006 AS DATE) = CAST(coalesce(h.FCHCOTIZA, h.FCHEDIT) AS DATE)
