-- Per requisition line, the largest approver id, status and step time, each independently.
SELECT SEQAPRODET, max(usuario) AS max_usuario, max(Estado) AS max_estado, max(fechaModi) AS last_step_at
FROM niveles GROUP BY SEQAPRODET
