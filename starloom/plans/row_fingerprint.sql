-- SHA-256 fingerprint of product, delivery time, received quantity and status of each order line.
SELECT Y20005, sha256(concat_ws('|',
    CASE WHEN Y20001 IS NULL THEN 'N' ELSE CAST(length(Y20001) AS VARCHAR) || ':' || Y20001 END,
    CASE WHEN FCHENTREGA IS NULL THEN 'N' ELSE CAST(length(strftime(FCHENTREGA, '%Y-%m-%d %H:%M:%S.%f')) AS VARCHAR) || ':' || strftime(FCHENTREGA, '%Y-%m-%d %H:%M:%S.%f') END,
    CASE WHEN RECIBIDO IS NULL THEN 'N' ELSE CAST(length(CAST(RECIBIDO AS VARCHAR)) AS VARCHAR) || ':' || CAST(RECIBIDO AS VARCHAR) END,
    CASE WHEN Estado IS NULL THEN 'N' ELSE CAST(length(CAST(Estado AS VARCHAR)) AS VARCHAR) || ':' || CAST(Estado AS VARCHAR) END)) AS fingerprint
FROM de20
