-- Every payment-method code row with its upper-cased, trimmed name.
SELECT CAST(SEQMA00 AS BIGINT) AS IdDimFormaPago,
       regexp_replace(nullif(regexp_replace(upper(replace(trim(nombre), 'ß', 'SS')), '\A[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+\z', '', 'g'), ''), '[|,\\\n\r\t"\x00\x1a]', ' ', 'g') AS DescripcionFormaPago
FROM ma00
WHERE upper(rtrim(clasif)) = 'FPAGO'
