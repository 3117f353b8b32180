-- Ordered amounts per month and supplier in local currency, at the latest rate known on the quotation day.
WITH pairs AS (
    SELECT CAST(coalesce(po.fecha_emi_oc, po.Y20006) AS DATE) AS ordered,
           upper(rtrim(coalesce(po.Y20011, l.SEQPROVEEDOR))) AS supplier,
           try_cast(coalesce(nullif(trim(po.Y20055), ''), CAST(l.MONEDA AS VARCHAR), '0') AS INTEGER) AS currency,
           round(coalesce(p.Y20084, l.CANTPED) * coalesce(p.Y20082, l.IMPPCOMPRA, 0), 2) AS amount,
           CAST(coalesce(h.FCHCOTIZA, h.FCHEDIT) AS DATE) + 1 AS next_day
    FROM comaproreqdet l
    JOIN comaproreqcab h ON h.SEQAPROCAB = l.SEQAPROCAB
    LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
    LEFT JOIN ca20 po ON po.SEQAPROCAB = l.SEQAPROCAB AND po.Y20005 = p.id_oc),
rates AS (SELECT Y50006 AS since, max(Y50C66) AS rate, lead(Y50006) OVER (ORDER BY Y50006) AS until FROM ma50 GROUP BY Y50006),
local AS (
    SELECT p.*, CASE WHEN currency = 1 THEN amount
                     WHEN currency = 2 THEN round(CAST(amount AS DECIMAL(24,2)) * CAST(r.rate AS DECIMAL(12,4)), 2) END AS converted,
           coalesce(currency = 1 OR (currency = 2 AND r.rate IS NOT NULL), false) AS is_converted
    FROM pairs p LEFT JOIN rates r ON r.since < p.next_day AND (r.until IS NULL OR r.until >= p.next_day)
    WHERE ordered IS NOT NULL)
SELECT CAST(date_trunc('month', ordered) AS DATE) AS month, supplier, count(*) AS order_lines,
       count(*) FILTER (NOT is_converted) AS unconverted_lines, CAST(coalesce(sum(converted), 0) AS DECIMAL(38,2)) AS amount_local
FROM local
GROUP BY 1, 2
