-- Product, supplier and currency ids of each line x order line pair through fallback codes.
SELECT l.SEQAPRODET, p.Y20005 AS po_line, prod.SEQMA04 AS IdDimProducto, supp.cod_prov AS IdDimProveedor,
       curr.SEQMA00 AS IdDimMoneda
FROM comaproreqdet l
LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
LEFT JOIN ca20 po ON po.SEQAPROCAB = l.SEQAPROCAB AND po.Y20005 = p.id_oc
LEFT JOIN ma04 prod ON upper(rtrim(prod.Y04001)) = upper(rtrim(coalesce(p.Y20001, l.SEQPRODUCTO)))
LEFT JOIN ma02 supp ON upper(rtrim(supp.Y02011)) = upper(rtrim(coalesce(po.Y20011, l.SEQPROVEEDOR)))
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS currency_code, SEQMA00 FROM ma00 WHERE upper(rtrim(clasif)) = '0002') curr
       ON curr.currency_code = try_cast(coalesce(nullif(trim(po.Y20055), ''), CAST(l.MONEDA AS VARCHAR), '0') AS INTEGER)
