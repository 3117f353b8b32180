-- Distinct origin codes of requisitions on parts requests, with fixed labels.
SELECT CAST(o AS INTEGER) AS IdDimTipoRequerimiento,
       CASE o WHEN 1 THEN 'SUGERIDO DE COMPRAS' WHEN 2 THEN 'CRONOGRAMA DE ENTREGA'
              WHEN 3 THEN 'CONTRATO MARCO' WHEN 4 THEN 'CONTRATO PROVEEDOR'
              ELSE 'COMPRA GENERAL' END AS DescripcionTipoRequerimiento
FROM (
    SELECT DISTINCT coalesce(h.id_origen_rq_ma00, 0) AS o
    FROM comaproreqcab h
    WHERE h.SEQPEDCAB IN (SELECT SEQPEDCAB FROM almpedidocab WHERE upper(rtrim(SERVREPUESTO)) = 'R')
) t
