-- Day of the first purchase receipt per link key.
SELECT coalesce(d.seqaprodet_de10, d.SEQLIQ) AS receipt_key, CAST(min(d.FCHMOV) AS DATE) AS FechaIngresoAlmacen
FROM de10 d JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
WHERE upper(rtrim(n.Y10004)) = 'I' AND n.Y10075 = 1 AND coalesce(d.seqaprodet_de10, d.SEQLIQ) IS NOT NULL
GROUP BY 1
