-- Receipts consumed by each issue, first in first out: units that both have the same number.
WITH moves AS (
    SELECT d.IdDetGuia, upper(rtrim(d.Y10001)) AS product, d.FCHMOV,
           coalesce(CASE upper(rtrim(n.Y10004)) WHEN 'I' THEN d.Y10079 WHEN 'S' THEN -d.Y10079 END, 0) AS movement
    FROM de10 d LEFT JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
    WHERE d.Y10001 IS NOT NULL),
ranges AS (
    SELECT *, movement < 0 AS is_issue, abs(movement) AS quantity,
           sum(abs(movement)) OVER (PARTITION BY product, movement < 0 ORDER BY FCHMOV, IdDetGuia) AS until
    FROM moves WHERE movement <> 0),
issue AS (SELECT * FROM ranges WHERE is_issue),
receipt AS (SELECT * FROM ranges WHERE NOT is_issue),
totals AS (
    SELECT product, coalesce(sum(quantity) FILTER (is_issue), 0) AS issued, coalesce(sum(quantity) FILTER (NOT is_issue), 0) AS received
    FROM ranges GROUP BY product),
matched AS (
    SELECT i.product, i.IdDetGuia AS issue_line, r.IdDetGuia AS receipt_line,
           least(i.until, r.until) - greatest(i.until - i.quantity, r.until - r.quantity) AS quantity,
           CAST(date_diff('day', CAST(r.FCHMOV AS DATE), CAST(i.FCHMOV AS DATE)) AS INTEGER) AS age_days
    FROM issue i JOIN receipt r ON r.product = i.product AND r.until > i.until - i.quantity AND i.until > r.until - r.quantity),
beyond AS (
    SELECT i.product, i.IdDetGuia, NULL, least(i.quantity, i.until - t.received), NULL
    FROM issue i JOIN totals t ON t.product = i.product WHERE i.until > t.received),
remaining AS (
    SELECT r.product, NULL, r.IdDetGuia, least(r.quantity, r.until - t.issued), NULL
    FROM receipt r JOIN totals t ON t.product = r.product WHERE r.until > t.issued)
SELECT product, issue_line, receipt_line, CAST(quantity AS DECIMAL(18,2)) AS quantity, age_days
FROM (SELECT * FROM matched UNION ALL SELECT * FROM beyond UNION ALL SELECT * FROM remaining)
