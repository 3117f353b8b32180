-- Parts requested and supplied per line of in-scope work orders.
WITH scope AS (
    SELECT wo.*, asset.*
    FROM orden_trabajo_cab wo
    JOIN activos asset ON wo.ot_bomba = asset.idactivos AND asset.idordentrabajocab_a = wo.id_orden_trab_cab
    WHERE wo.ot_fech_sist >= TIMESTAMP '2025-01-01' AND upper(rtrim(asset.site_destino)) = '001')
SELECT l.id_orden_trabajo_det AS IdFactMantenimiento,
       CAST(year(s.ot_fech_sist) * 10000 + month(s.ot_fech_sist) * 100 + day(s.ot_fech_sist) AS INTEGER) AS IdDimFechaRegistro,
       l.id_orden_trab_cab AS IdDimOrdenTrabajo, st.SEQMA00 AS IdDimEstadoItemOt,
       l.otd_prdiddet AS IdDimProducto, s.idactivos AS IdEquipoBomba,
       CAST(l.otd_cantidad AS DECIMAL(18,2)) AS CantidadSolicitada,
       CAST(coalesce(l.otd_cnt_atendida, 0) AS DECIMAL(18,2)) AS CantidadAtendida
FROM orden_trabajo_det l
JOIN scope s ON s.id_orden_trab_cab = l.id_orden_trab_cab
JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00
      FROM ma00 WHERE upper(rtrim(clasif)) = 'MTTODESTADET') st
  ON st.code = coalesce(l.otd_idestadodet, 1)
