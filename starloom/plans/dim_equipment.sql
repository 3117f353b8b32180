-- In-scope pumps with type, power, brand and model labels.
WITH scope AS (
    SELECT wo.*, asset.*
    FROM orden_trabajo_cab wo
    JOIN activos asset ON wo.ot_bomba = asset.idactivos AND asset.idordentrabajocab_a = wo.id_orden_trab_cab
    WHERE wo.ot_fech_sist >= TIMESTAMP '2025-01-01' AND upper(rtrim(asset.site_destino)) = '001')
SELECT s.idactivos AS IdEquipoBomba, regexp_replace(nullif(regexp_replace(upper(replace(s.codsmg, 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS CodigoEquipo,
       regexp_replace(nullif(regexp_replace(upper(replace(t.nombre, 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS TipoEquipo, regexp_replace(nullif(regexp_replace(upper(replace(p.nombre, 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS PotenciaEquipo,
       regexp_replace(nullif(regexp_replace(upper(replace(m.nombre, 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS MarcaEquipo, regexp_replace(nullif(regexp_replace(upper(replace(o.nombre, 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS ModeloEquipo
FROM scope s
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, nombre FROM ma00 WHERE upper(rtrim(clasif)) = 'PLATIPBO' AND estado = 1) t ON t.code = s.categoria
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, nombre FROM ma00 WHERE upper(rtrim(clasif)) = 'PLAPOTEN' AND estado = 1) p ON p.code = s.potencia
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, nombre FROM ma00 WHERE upper(rtrim(clasif)) = 'PLAMARC' AND estado = 1) m ON m.code = s.marca
LEFT JOIN (SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, nombre FROM ma00 WHERE upper(rtrim(clasif)) = 'PLAMODE' AND estado = 1) o ON o.code = s.modelo
