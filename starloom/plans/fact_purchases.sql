-- The purchasing fact as of 2026-06-15, built on order lines with repaired received quantities.
WITH notes AS (SELECT IdCabGuia, upper(rtrim(Y10004)) AS dir, Y10075 AS reason FROM ca10),
mv AS (SELECT d.*, n.dir, n.reason FROM de10 d JOIN notes n ON n.IdCabGuia = d.IdCabGuia),
direct AS (
    SELECT SEQLIQ AS po_line,
           sum(CASE WHEN dir = 'I' AND reason = 1 THEN Y10079 END) AS received,
           sum(CASE WHEN dir = 'S' AND reason = 9 THEN Y10079 END) AS returned
    FROM mv GROUP BY SEQLIQ),
repl AS (
    SELECT t.SEQLIQ AS po_line, sum(m.Y10079) AS replaced
    FROM mv m JOIN de10 t ON t.IdDetGuia = m.IdDetGuiaExt
    WHERE m.dir = 'I' AND m.reason = 9
    GROUP BY t.SEQLIQ),
elig AS (
    SELECT DISTINCT l.Y20005
    FROM de20 l JOIN ca20 h ON h.Y20005 = l.id_oc
    WHERE l.RECIBIDO > l.Y20084 AND upper(rtrim(h.Y20004)) = 'P'
      AND coalesce(h.fecha_emi_oc, h.Y20006) >= TIMESTAMP '2024-01-01'),
pol AS (
    SELECT l.Y20005, l.id_oc, l.SEQAPRODET, l.Y20001, l.FCHENTREGA, l.Estado, l.Y20084,
           CAST(CASE WHEN e.Y20005 IS NOT NULL
                     THEN abs(coalesce(c.received, 0) - (coalesce(c.returned, 0) - coalesce(r.replaced, 0)))
                     ELSE l.RECIBIDO END AS DECIMAL(18,2)) AS RECIBIDO,
           l.CantDevolucion, l.Y20082, l.afectoigv, l.tipo_igv_d20
    FROM de20 l
    LEFT JOIN elig e ON e.Y20005 = l.Y20005
    LEFT JOIN direct c ON c.po_line = l.Y20005
    LEFT JOIN repl r ON r.po_line = l.Y20005),
inbox AS (
    SELECT SEQAPRODET,
           CAST(min(CASE WHEN Nivel = 3 THEN fechaModi END) AS DATE) AS FechaIngresoBandeja,
           CAST(max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) AS DATE) AS FechaSalidaBandeja
    FROM niveles
    WHERE usuario IS NOT NULL AND usuario <> 6106
    GROUP BY SEQAPRODET
    HAVING min(CASE WHEN Nivel = 3 THEN fechaModi END) IS NOT NULL
        OR max(CASE WHEN Nivel >= 8 AND Estado = 23 THEN fechaModi END) IS NOT NULL),
receipt AS (
    SELECT coalesce(d.seqaprodet_de10, d.SEQLIQ) AS receipt_key, CAST(min(d.FCHMOV) AS DATE) AS FechaIngresoAlmacen
    FROM de10 d JOIN notes n ON n.IdCabGuia = d.IdCabGuia
    WHERE n.dir = 'I' AND n.reason = 1 AND coalesce(d.seqaprodet_de10, d.SEQLIQ) IS NOT NULL
    GROUP BY 1),
req AS (
    SELECT * FROM almpedidocab
    WHERE upper(rtrim(SERVREPUESTO)) = 'R'
      AND FCHEDIT >= TIMESTAMP '2025-01-01' AND FCHEDIT < TIMESTAMP '2027-01-01')
SELECT
    l.SEQAPRODET AS IdFactCompras,
    CAST(req.FCHEDIT AS DATE) AS FechaRequerimiento,
    CAST(coalesce(po.fecha_emi_oc, po.Y20006) AS DATE) AS FechaOrdenCompra,
    CAST(coalesce(p.FCHENTREGA, l.FCHENTREGA) AS DATE) AS FechaEntregaItem,
    receipt.FechaIngresoAlmacen,
    CASE WHEN coalesce(po.PROCESOO, h.PROCESOR) IN (4, 18, 20) THEN i.FechaIngresoBandeja END AS FechaIngresoBandeja,
    CASE WHEN coalesce(po.PROCESOO, h.PROCESOR) IN (4, 18, 20) THEN i.FechaSalidaBandeja END AS FechaSalidaBandeja,
    CAST(coalesce(po.PROCESOO, h.PROCESOR) AS INTEGER) AS IdDimFlujoCompra,
    curr.SEQMA00 AS IdDimMoneda,
    prod.SEQMA04 AS IdDimProducto,
    supp.cod_prov AS IdDimProveedor,
    regexp_replace(nullif(regexp_replace(req.SITEIDORIG, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS IdDimSite,
    CAST(coalesce(req.IDUSER, h.idusu_genreq_cmc) AS BIGINT) AS IdDimPersonalGenera,
    CAST(coalesce(l.idusuario_ctz_crd, 0) AS BIGINT) AS IdDimPersonalComprador,
    CAST(coalesce(s.usuario, 0) AS BIGINT) AS IdDimPersonalBandeja,
    CAST(coalesce(p.Estado, s.Estado) AS INTEGER) AS IdDimEstadoItem,
    CAST(po.EstadoDoc AS INTEGER) AS IdDimEstadoOC,
    CAST(l.id_estado_aten_alm_crd AS INTEGER) AS IdDimEstadoAlmacen,
    CAST(coalesce(po.FORMAPAGO, h.FORMAPAGO, 0) AS BIGINT) AS IdDimFormaPago,
    CAST(coalesce(l.id_tipo_proyecto_ctz, 0) AS INTEGER) AS IdDimTipoProyecto,
    CAST(coalesce(h.id_origen_rq_ma00, 0) AS INTEGER) AS IdDimTipoRequerimiento,
    regexp_replace(nullif(regexp_replace(req.NROREQUISION, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS NroRequisicion,
    regexp_replace(nullif(regexp_replace(po.CORRESMG, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS NroOrdenCompra,
    CAST(coalesce(p.Y20084, l.CANTPED) AS DECIMAL(18,2)) AS CantPedida,
       CAST(coalesce(p.RECIBIDO, 0) AS DECIMAL(18,2)) AS CantAtendida,
       CAST(coalesce(p.CantDevolucion, 0) AS DECIMAL(18,2)) AS CantDevolucion,
       CAST(coalesce(p.Y20082, l.IMPPCOMPRA, 0) AS DECIMAL(18,4)) AS PrecioCompra,
    CAST(r.Y50C66 AS DECIMAL(18,4)) AS TipoCambio,
    CAST(CASE WHEN coalesce(p.afectoigv, l.afectoigv, 1) = 0 THEN coalesce(p.tipo_igv_d20, 0) ELSE 0 END
            AS DECIMAL(18,2)) AS Igv
FROM req
JOIN comaproreqcab h ON h.SEQPEDCAB = req.SEQPEDCAB
JOIN comaproreqdet l ON l.SEQAPROCAB = h.SEQAPROCAB
JOIN niveles s ON s.SEQAPRODET = l.SEQAPRODET AND s.codnivel = l.codnivel
LEFT JOIN pol p ON p.SEQAPRODET = l.SEQAPRODET
LEFT JOIN ca20 po ON po.SEQAPROCAB = h.SEQAPROCAB AND po.Y20005 = p.id_oc
LEFT JOIN ma04 prod ON upper(rtrim(prod.Y04001)) = upper(rtrim(coalesce(p.Y20001, l.SEQPRODUCTO)))
LEFT JOIN ma02 supp ON upper(rtrim(supp.Y02011)) = upper(rtrim(coalesce(po.Y20011, l.SEQPROVEEDOR)))
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS currency_code, SEQMA00 FROM ma00 WHERE upper(rtrim(clasif)) = '0002') curr
       ON curr.currency_code = try_cast(coalesce(nullif(trim(po.Y20055), ''), CAST(l.MONEDA AS VARCHAR), '0') AS INTEGER)
LEFT JOIN inbox i ON i.SEQAPRODET = l.SEQAPRODET
LEFT JOIN ma50 r ON CAST(r.Y50006 AS DATE) = CAST(coalesce(h.FCHCOTIZA, h.FCHEDIT) AS DATE)
LEFT JOIN receipt ON receipt.receipt_key = coalesce(p.Y20005, l.SEQAPRODET)
