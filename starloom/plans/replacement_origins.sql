-- The first line of each replacement line's chain; chains that come back to one of their lines have none.
WITH RECURSIVE walk AS (
    SELECT d.IdDetGuia AS line, t.IdDetGuia AS at, t.IdDetGuiaExt AS further, t.SEQLIQ AS seqliq, 1 AS hops, [d.IdDetGuia] AS passed
    FROM de10 d JOIN de10 t ON t.IdDetGuia = d.IdDetGuiaExt
    UNION ALL
    SELECT w.line, t.IdDetGuia, t.IdDetGuiaExt, t.SEQLIQ, w.hops + 1, list_append(w.passed, w.at)
    FROM walk w JOIN de10 t ON t.IdDetGuia = w.further
    WHERE NOT list_contains(w.passed, w.at)),
origin AS (
    SELECT w.* FROM walk w
    WHERE NOT EXISTS (SELECT 1 FROM de10 t WHERE t.IdDetGuia = w.further))
SELECT d.IdDetGuia, o.at AS origin_line, o.seqliq AS origin_seqliq, o.hops, d.Y10079
FROM de10 d
JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
JOIN de10 t ON t.IdDetGuia = d.IdDetGuiaExt
LEFT JOIN origin o ON o.line = d.IdDetGuia
WHERE upper(rtrim(n.Y10004)) = 'I' AND n.Y10075 = 9
