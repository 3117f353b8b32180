-- Replacement movement lines linked one hop to the line they replace.
SELECT d.IdDetGuia, t.IdDetGuia AS replaced_line, t.SEQLIQ AS replaced_seqliq, d.Y10079
FROM de10 d
JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
JOIN de10 t ON t.IdDetGuia = d.IdDetGuiaExt
WHERE upper(rtrim(n.Y10004)) = 'I' AND n.Y10075 = 9
