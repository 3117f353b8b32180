-- Requests dated in 2025 to 2029 (two years either side of 2027).
SELECT SEQPEDCAB, FCHEDIT FROM almpedidocab WHERE year(FCHEDIT) BETWEEN 2025 AND 2029
