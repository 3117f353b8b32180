-- Parts requests of 2025 and 2026 (as of 2026-06-15), with cleaned request number.
SELECT SEQPEDCAB, CAST(FCHEDIT AS DATE) AS FechaRequerimiento, regexp_replace(nullif(regexp_replace(NROREQUISION, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS NROREQUISION
FROM almpedidocab
WHERE upper(rtrim(SERVREPUESTO)) = 'R'
  AND FCHEDIT >= TIMESTAMP '2025-01-01' AND FCHEDIT < TIMESTAMP '2027-01-01'
