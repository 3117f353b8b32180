-- Flow, payment method, order status, number and date of each line x order line pair.
SELECT l.SEQAPRODET, p.Y20005 AS po_line,
       CAST(coalesce(po.PROCESOO, h.PROCESOR) AS INTEGER) AS IdDimFlujoCompra,
       CAST(coalesce(po.FORMAPAGO, h.FORMAPAGO, 0) AS BIGINT) AS IdDimFormaPago,
       CAST(po.EstadoDoc AS INTEGER) AS IdDimEstadoOC,
       regexp_replace(nullif(regexp_replace(po.CORRESMG, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS NroOrdenCompra,
       CAST(coalesce(po.fecha_emi_oc, po.Y20006) AS DATE) AS FechaOrdenCompra
FROM comaproreqdet l
LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
LEFT JOIN ca20 po ON po.SEQAPROCAB = l.SEQAPROCAB AND po.Y20005 = p.id_oc
JOIN comaproreqcab h ON h.SEQAPROCAB = l.SEQAPROCAB
