-- Project types by integer code plus the unknown member; duplicates dropped before cleaning.
SELECT CAST(IdDimTipoProyecto AS INTEGER) AS IdDimTipoProyecto,
       regexp_replace(nullif(regexp_replace(DescripcionTipoProyecto, '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS DescripcionTipoProyecto
FROM (
    SELECT (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS IdDimTipoProyecto, upper(replace(nombre, 'ß', 'SS')) AS DescripcionTipoProyecto
    FROM ma00 WHERE upper(rtrim(clasif)) = 'TIPROYECTLOG'
    UNION
    SELECT 0, 'SIN ASIGNAR'
) t
