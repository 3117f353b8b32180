-- Each movement note with the label of its reason among active codes of its direction's class.
SELECT n.IdCabGuia, n.Y10075, regexp_replace(nullif(regexp_replace(upper(replace(trim(t.descrip), 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS reason_label
FROM ca10 n
LEFT JOIN (SELECT upper(rtrim(clasif)) AS cls, (CASE WHEN trim(codigo) = '' THEN 0 ELSE try_cast(trim(codigo) AS INTEGER) END) AS code, SEQMA00, descrip, estado FROM ma00 WHERE upper(rtrim(clasif)) IN ('0004', '0005') AND estado = 1) t ON t.cls = CASE WHEN upper(rtrim(n.Y10004)) = 'I' THEN '0004' ELSE '0005' END AND t.code = n.Y10075
