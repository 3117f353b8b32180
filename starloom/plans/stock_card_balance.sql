-- Every movement line with its product's balance after it.
SELECT IdDetGuia, Y10001, FCHMOV, movement,
       CAST(sum(movement) OVER (PARTITION BY upper(rtrim(Y10001)) ORDER BY FCHMOV, IdDetGuia) AS DECIMAL(28,2)) AS balance
FROM (SELECT d.IdDetGuia, d.Y10001, d.FCHMOV,
             CAST(coalesce(CASE upper(rtrim(n.Y10004)) WHEN 'I' THEN d.Y10079 WHEN 'S' THEN -d.Y10079 END, 0)
                  AS DECIMAL(18,2)) AS movement
      FROM de10 d LEFT JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
      WHERE d.Y10001 IS NOT NULL)
