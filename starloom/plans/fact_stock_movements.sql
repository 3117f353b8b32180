-- The stock-movement ledger: movement lines with a known note and product, typed by reason.
SELECT d.IdDetGuia AS IdFactKardex, CAST(d.FCHMOV AS DATE) AS FechaMovimientoKardex,
       prod.SEQMA04 AS IdDimProducto, t.SEQMA00 AS IdDimTipoMovimiento,
       coalesce(d.seqaprodet_de10, d.SEQLIQ) AS IdFactCompras, d.Y10079 AS CantidadKardex
FROM de10 d
JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
JOIN ma04 prod ON upper(rtrim(prod.Y04001)) = upper(rtrim(d.Y10001))
LEFT JOIN (SELECT upper(rtrim(clasif)) AS cls, (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, descrip, estado FROM ma00 WHERE upper(rtrim(clasif)) IN ('0004', '0005')) t ON t.cls = CASE WHEN upper(rtrim(n.Y10004)) = 'I' THEN '0004' ELSE '0005' END AND t.code = n.Y10075
