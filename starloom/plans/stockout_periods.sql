-- Periods in which a product's closing balance is zero or less.
WITH moves AS (
    SELECT d.IdDetGuia, upper(rtrim(d.Y10001)) AS product, d.FCHMOV,
           coalesce(CASE upper(rtrim(n.Y10004)) WHEN 'I' THEN d.Y10079 WHEN 'S' THEN -d.Y10079 END, 0) AS movement
    FROM de10 d LEFT JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
    WHERE d.Y10001 IS NOT NULL),
closing AS (
    SELECT product, CAST(FCHMOV AS DATE) AS day, sum(sum(movement)) OVER (PARTITION BY product ORDER BY CAST(FCHMOV AS DATE)) AS balance
    FROM moves GROUP BY product, CAST(FCHMOV AS DATE)),
covered AS (
    SELECT *, count(*) FILTER (balance > 0) OVER (PARTITION BY product ORDER BY day) AS period FROM closing),
ends AS (SELECT product, period, min(day) AS covered_from FROM covered WHERE balance > 0 GROUP BY product, period)
SELECT c.product, min(c.day) AS first_day, CAST(any_value(e.covered_from) - 1 AS DATE) AS last_day,
       CAST(min(c.balance) AS DECIMAL(28,2)) AS lowest_balance
FROM covered c LEFT JOIN ends e ON e.product = c.product AND e.period = c.period + 1
WHERE c.balance <= 0
GROUP BY c.product, c.period
