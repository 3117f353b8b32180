-- Order lines recorded as receiving more than ordered on goods orders issued from 2024 on.
SELECT l.Y20005, l.id_oc, l.Y20084, l.RECIBIDO, CAST(l.RECIBIDO - l.Y20084 AS DECIMAL(18,2)) AS excess
FROM de20 l
WHERE l.RECIBIDO > l.Y20084
  AND EXISTS (SELECT 1 FROM ca20 h WHERE h.Y20005 = l.id_oc AND upper(rtrim(h.Y20004)) = 'P'
              AND coalesce(h.fecha_emi_oc, h.Y20006) >= TIMESTAMP '2024-01-01')
