-- Per supplier: purchase lines of 2025 and 2026 ordered, received and late, and mean days between their dates.
WITH receipt AS (
    SELECT coalesce(d.seqaprodet_de10, d.SEQLIQ) AS receipt_key, CAST(min(d.FCHMOV) AS DATE) AS received
    FROM de10 d JOIN ca10 n ON n.IdCabGuia = d.IdCabGuia
    WHERE upper(rtrim(n.Y10004)) = 'I' AND n.Y10075 = 1
    GROUP BY 1),
pairs AS (
    SELECT coalesce(o.Y20011, l.SEQPROVEEDOR) AS tax_id,
           CAST(q.FCHEDIT AS DATE) AS requested,
           CAST(coalesce(o.fecha_emi_oc, o.Y20006) AS DATE) AS ordered,
           CAST(coalesce(p.FCHENTREGA, l.FCHENTREGA) AS DATE) AS due,
           r.received
    FROM almpedidocab q
    JOIN comaproreqcab h ON h.SEQPEDCAB = q.SEQPEDCAB
    JOIN comaproreqdet l ON l.SEQAPROCAB = h.SEQAPROCAB
    JOIN niveles s ON s.SEQAPRODET = l.SEQAPRODET AND s.codnivel = l.codnivel
    LEFT JOIN de20 p ON p.SEQAPRODET = l.SEQAPRODET
    LEFT JOIN ca20 o ON o.SEQAPROCAB = h.SEQAPROCAB AND o.Y20005 = p.id_oc
    LEFT JOIN receipt r ON r.receipt_key = coalesce(p.Y20005, l.SEQAPRODET)
    WHERE upper(rtrim(q.SERVREPUESTO)) = 'R' AND year(q.FCHEDIT) IN (2025, 2026))
SELECT m.cod_prov AS IdDimProveedor,
       count(*) AS lines,
       count(ordered) AS ordered_lines,
       count(received) AS received_lines,
       count(*) FILTER (WHERE received > due) AS late_lines,
       avg(ordered - requested) AS days_to_order,
       avg(received - ordered) AS days_to_receipt
FROM pairs LEFT JOIN ma02 m ON upper(rtrim(m.Y02011)) = upper(rtrim(tax_id))
GROUP BY m.cod_prov
