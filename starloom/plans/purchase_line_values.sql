-- Quantities, price and tax of each requisition line x order line pair.
SELECT l.SEQAPRODET AS IdFactCompras, p.Y20005 AS po_line,
       CAST(coalesce(p.Y20084, l.CANTPED) AS DECIMAL(18,2)) AS CantPedida,
       CAST(coalesce(p.RECIBIDO, 0) AS DECIMAL(18,2)) AS CantAtendida,
       CAST(coalesce(p.CantDevolucion, 0) AS DECIMAL(18,2)) AS CantDevolucion,
       CAST(coalesce(p.Y20082, l.IMPPCOMPRA, 0) AS DECIMAL(18,4)) AS PrecioCompra,
       CAST(CASE WHEN coalesce(p.afectoigv, l.afectoigv, 1) = 0 THEN coalesce(p.tipo_igv_d20, 0) ELSE 0 END
            AS DECIMAL(18,2)) AS Igv
FROM comaproreqdet l
LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
