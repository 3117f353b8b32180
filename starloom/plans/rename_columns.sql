-- Order lines with ordered and received quantity names swapped and the product code renamed.
SELECT Y20005, id_oc, SEQAPRODET, Y20001 AS product_code, FCHENTREGA, Estado,
       Y20084 AS RECIBIDO, RECIBIDO AS Y20084, CantDevolucion, Y20082, afectoigv, tipo_igv_d20
FROM de20
