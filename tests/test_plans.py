"""Hand-made cases for the dimensions and facts: each rule and fallback on rows
built here, so a mistake shared by a job and its expected-result SQL still shows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from starloom.plans import inventory, maintenance, masters, purchasing
from starloom.sources.erp import erp_schema

T = dt.datetime


def table(spark, name, *rows):
    """A DataFrame of an ERP table; columns a row omits are NULL."""
    schema = erp_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def empty(spark, name):
    return spark.createDataFrame([], erp_schema(name))


def test_product_needs_family_and_unit(spark):
    products = table(spark, "ma04",
                     {"SEQMA04": 1, "Y04001": "001", "Y04002": "Bomba", "Y04031": 10, "Y04033": "und "},
                     {"SEQMA04": 2, "Y04001": "002", "Y04031": 99, "arbol_id": 10, "Y04033": "UND"},
                     {"SEQMA04": 3, "Y04001": "003", "arbol_id": 10, "Y04033": "UND"},
                     {"SEQMA04": 4, "Y04001": "004", "Y04031": 10, "Y04033": "XX"})
    families = spark.createDataFrame([(10, " familia 10")], "ARBOL_ID long, descrip string")
    codes = table(spark, "ma00", {"SEQMA00": 5, "clasif": "0003", "codigo": "UND", "descrip": "unidad"})
    got = sorted(masters.dim_product(products, families, codes).collect())
    assert got == [(1, "001", "Bomba", "FAMILIA 10", "UNIDAD"), (3, "003", None, "FAMILIA 10", "UNIDAD")]


def test_staff_and_project_type_unknown_member(spark):
    staff = spark.createDataFrame([(7, "ana", None)], "id_personal long, nombres string, apellidos string")
    assert sorted(masters.dim_staff(staff).collect()) == [(0, "SIN ASIGNAR", "-"), (7, "ANA", "-")]
    codes = table(spark, "ma00", {"SEQMA00": 1, "clasif": "TIPROYECTLOG", "codigo": "0", "nombre": "otro"},
                  {"SEQMA00": 2, "clasif": "tiproyectlog ", "codigo": "07", "nombre": "obra"})
    assert sorted(masters.dim_project_type(codes).collect()) == [(0, "OTRO"), (0, "SIN ASIGNAR"), (7, "OBRA")]


def test_requisition_origin_labels(spark):
    requests = table(spark, "almpedidocab", *[{"SEQPEDCAB": i, "SERVREPUESTO": "r "} for i in range(1, 5)],
                     {"SEQPEDCAB": 9, "SERVREPUESTO": "S"})
    headers = table(spark, "comaproreqcab", {"SEQAPROCAB": 1, "SEQPEDCAB": 1},
                    {"SEQAPROCAB": 2, "SEQPEDCAB": 2, "id_origen_rq_ma00": 0},
                    {"SEQAPROCAB": 3, "SEQPEDCAB": 3, "id_origen_rq_ma00": 3},
                    {"SEQAPROCAB": 4, "SEQPEDCAB": 4, "id_origen_rq_ma00": 9},
                    {"SEQAPROCAB": 5, "SEQPEDCAB": 9, "id_origen_rq_ma00": 1})
    got = sorted(masters.dim_requisition_type(requests, headers).collect())
    assert got == [(0, "COMPRA GENERAL"), (3, "CONTRATO MARCO"), (9, "COMPRA GENERAL")]


def test_calendar_size_and_bounds(spark):
    cal = masters.dim_calendar(spark)
    assert cal.count() == 18628
    assert cal.agg({"IdDimFecha": "min"}).collect()[0][0] == 20000101


def _purchase_inputs(spark, **over):
    base = dict(
        requests=table(spark, "almpedidocab", {"SEQPEDCAB": 1, "FCHEDIT": T(2025, 3, 1), "SERVREPUESTO": "R",
                                               "NROREQUISION": " RQ-1,", "SITEIDORIG": "001", "IDUSER": 5}),
        headers=table(spark, "comaproreqcab", {"SEQAPROCAB": 10, "SEQPEDCAB": 1, "PROCESOR": 5,
                                                "FCHEDIT": T(2025, 3, 2, 10), "FORMAPAGO": 3}),
        lines=table(spark, "comaproreqdet", {"SEQAPRODET": 100, "SEQAPROCAB": 10, "codnivel": 2, "CANTPED": D("5"),
                                              "IMPPCOMPRA": D("2.5"), "SEQPRODUCTO": "P1", "MONEDA": 1}),
        steps=table(spark, "niveles", {"SEQAPRODET": 100, "codnivel": 2, "Nivel": 3, "usuario": 44, "Estado": 23,
                                       "fechaModi": T(2025, 3, 3)},
                    {"SEQAPRODET": 100, "codnivel": 1, "Nivel": 3, "usuario": 6106, "fechaModi": T(2025, 3, 2)}),
        po_headers=empty(spark, "ca20"), po_lines=empty(spark, "de20"), notes=empty(spark, "ca10"),
        movement_lines=empty(spark, "de10"),
        rates=table(spark, "ma50", {"Y50006": T(2025, 3, 1, 9), "Y50C66": D("3.7")}),
        products=table(spark, "ma04", {"SEQMA04": 7, "Y04001": "p1 "}), suppliers=empty(spark, "ma02"),
        codes=table(spark, "ma00", {"SEQMA00": 70, "clasif": "0002", "codigo": "01"}))
    base.update(over)
    return base


def _fact(spark, as_of="2025-06-01", **over):
    i = _purchase_inputs(spark, **over)
    return purchasing.fact_purchases(i["requests"], i["headers"], i["lines"], i["steps"], i["po_headers"],
                                     i["po_lines"], i["notes"], i["movement_lines"], i["rates"], i["products"],
                                     i["suppliers"], i["codes"], as_of).collect()


def test_fact_without_order_uses_line_values(spark):
    (row,) = _fact(spark)
    assert (row.CantPedida, row.CantAtendida, row.PrecioCompra, row.FechaOrdenCompra) == (
        D("5.00"), D("0.00"), D("2.5000"), None)
    assert (row.IdDimProducto, row.IdDimMoneda, row.IdDimPersonalBandeja, row.IdDimFormaPago) == (7, 70, 44, 3)
    assert row.NroRequisicion == "RQ-1 " and row.IdDimSite == "001"
    assert row.TipoCambio is None  # the rate exists only for the day before the quotation day
    assert row.FechaIngresoBandeja is None  # flow 5 does not go through the inbox


def test_fact_rate_same_day_and_inbox_flow(spark):
    headers = table(spark, "comaproreqcab", {"SEQAPROCAB": 10, "SEQPEDCAB": 1, "PROCESOR": 4,
                                              "FCHCOTIZA": T(2025, 3, 1, 17), "FCHEDIT": T(2025, 3, 2)})
    (row,) = _fact(spark, headers=headers)
    assert row.TipoCambio == D("3.7000")
    assert row.FechaIngresoBandeja == dt.date(2025, 3, 3)  # the system account's earlier step is ignored


def test_fact_two_order_lines_repeat_id_and_missing_step_drops(spark):
    po_lines = table(spark, "de20", {"Y20005": 500, "id_oc": 50, "SEQAPRODET": 100, "Y20084": D("1")},
                     {"Y20005": 501, "id_oc": 50, "SEQAPRODET": 100, "Y20084": D("2")})
    assert sorted(r.CantPedida for r in _fact(spark, po_lines=po_lines)) == [D("1.00"), D("2.00")]
    lines = table(spark, "comaproreqdet", {"SEQAPRODET": 100, "SEQAPROCAB": 10, "codnivel": 7})
    assert _fact(spark, lines=lines) == []


def test_fact_tax_only_when_not_taxed(spark):
    def igv(flag_pol, flag_line):
        po_lines = table(spark, "de20", {"Y20005": 500, "id_oc": 50, "SEQAPRODET": 100, "Y20084": D("1"),
                                         "afectoigv": flag_pol, "tipo_igv_d20": D("18")})
        lines = table(spark, "comaproreqdet", {"SEQAPRODET": 100, "SEQAPROCAB": 10, "codnivel": 2,
                                                "afectoigv": flag_line})
        return _fact(spark, po_lines=po_lines, lines=lines)[0].Igv
    assert (igv(0, None), igv(1, 0), igv(None, None)) == (D("18.00"), D("0.00"), D("0.00"))


def test_fact_receipt_key_prefers_order_line(spark):
    po_lines = table(spark, "de20", {"Y20005": 500, "id_oc": 50, "SEQAPRODET": 100, "Y20084": D("1")})
    notes = table(spark, "ca10", {"IdCabGuia": 1, "Y10004": "I", "Y10075": 1})
    moves = table(spark, "de10", {"IdDetGuia": 1, "IdCabGuia": 1, "seqaprodet_de10": 100, "SEQLIQ": 500,
                                  "FCHMOV": T(2025, 4, 1)})
    (row,) = _fact(spark, po_lines=po_lines, notes=notes, movement_lines=moves)
    assert row.FechaIngresoAlmacen is None  # the receipt is keyed by the requisition line


def test_fact_request_window(spark):
    requests = table(spark, "almpedidocab", *[
        {"SEQPEDCAB": i, "FCHEDIT": t, "SERVREPUESTO": "R", "NROREQUISION": str(i)}
        for i, t in enumerate([T(2023, 12, 31), T(2024, 1, 1), T(2025, 12, 31), T(2026, 1, 1)], start=1)])
    kept = purchasing.purchase_request_scope(requests, "2025-06-01").collect()
    assert sorted(r.SEQPEDCAB for r in kept) == [2, 3]


def _repair(spark, stored, moves):
    po_lines = table(spark, "de20", {"Y20005": 500, "id_oc": 50, "SEQAPRODET": 1, "Y20084": D("10"),
                                     "RECIBIDO": stored})
    po_headers = table(spark, "ca20", {"Y20005": 50, "SEQAPROCAB": 1, "Y20004": "P", "CORRESMG": "x",
                                       "Y20006": T(2024, 2, 1)})
    notes = table(spark, "ca10", {"IdCabGuia": 1, "Y10004": "I", "Y10075": 1},
                  {"IdCabGuia": 2, "Y10004": "S", "Y10075": 9}, {"IdCabGuia": 3, "Y10004": "I", "Y10075": 9})
    moves = table(spark, "de10", *moves) if moves else empty(spark, "de10")
    return purchasing.repair_received_quantity(po_lines, po_headers, moves, notes).collect()[0].RECIBIDO


def test_repair_received_quantity(spark):
    full = [{"IdDetGuia": 1, "IdCabGuia": 1, "SEQLIQ": 500, "Y10079": D("10")},
            {"IdDetGuia": 2, "IdCabGuia": 2, "SEQLIQ": 500, "Y10079": D("4")},
            {"IdDetGuia": 3, "IdCabGuia": 3, "IdDetGuiaExt": 2, "SEQLIQ": 999, "Y10079": D("3")}]
    assert _repair(spark, D("14"), full) == D("9.00")
    small = [{"IdDetGuia": 1, "IdCabGuia": 1, "SEQLIQ": 500, "Y10079": D("2")},
             {"IdDetGuia": 2, "IdCabGuia": 2, "SEQLIQ": 500, "Y10079": D("5")}]
    assert _repair(spark, D("14"), small) == D("3.00")
    assert (_repair(spark, D("14"), []), _repair(spark, D("10"), []), _repair(spark, None, [])) == (
        D("0.00"), D("10.00"), None)


def test_ledger_typing_and_product_match(spark):
    notes = table(spark, "ca10", {"IdCabGuia": 1, "Y10004": None, "Y10075": 4},
                  {"IdCabGuia": 2, "Y10004": "i", "Y10075": 77})
    moves = table(spark, "de10", {"IdDetGuia": 1, "IdCabGuia": 1, "Y10001": "p1", "FCHMOV": T(2025, 1, 1, 8)},
                  {"IdDetGuia": 2, "IdCabGuia": 2, "Y10001": "P1 ", "SEQLIQ": 9},
                  {"IdDetGuia": 3, "IdCabGuia": 1, "Y10001": "unknown"})
    products = table(spark, "ma04", {"SEQMA04": 7, "Y04001": "P1"})
    codes = table(spark, "ma00", {"SEQMA00": 40, "clasif": "0004", "codigo": "04"},
                  {"SEQMA00": 50, "clasif": "0005", "codigo": "04", "estado": 0})
    got = sorted(inventory.fact_stock_movements(moves, notes, products, codes).collect())
    assert got == [(1, dt.date(2025, 1, 1), 7, 50, None, None), (2, None, 7, None, 9, None)]


def test_available_stock(spark):
    stock = spark.createDataFrame([(1, "P1", "001", D("10")), (2, "P2", "001", D("2")), (3, "P3", "001", D("0"))],
                                  "MA08PK long, Y08001 string, Y08596 string, Y08056 decimal(18,2)")
    products = table(spark, "ma04", {"SEQMA04": 11, "Y04001": "P1"}, {"SEQMA04": 12, "Y04001": "P2"},
                     {"SEQMA04": 13, "Y04001": "P3"})
    locations = spark.createDataFrame([(1, "Cuarentena A", 1), (2, "zona CUARE", 1), (3, "cuarentena", 0)],
                                      "idubicacionalmacen long, nombre_ua string, idestado_ua int")
    held = spark.createDataFrame([("P1", "001", 1, D("3")), ("P1", "001", 2, D("2")), ("P1", "001", 3, D("4")),
                                  ("P2", "001", 1, D("5"))],
                                 "codigo_sxu string, almacen_sxu string, ubicacion_sxu long, stock_sxu decimal(18,2)")
    got = sorted(inventory.fact_stock_available(stock, products, held, locations).collect())
    assert got == [(1, 11, D("10.00"), D("5.00")), (2, 12, D("2.00"), D("-3.00"))]


def _maintenance_inputs(spark):
    assets = spark.createDataFrame(
        [(1, "b1", 1, 1, 1, 1, 100, "001"), (2, "b2", 1, 1, 1, 1, 200, "001"), (3, "b3", 1, 1, 1, 1, 300, "001"),
         (4, "b4", 1, 1, 1, 1, 400, "001")],
        "idactivos long, codsmg string, modelo int, potencia int, marca int, categoria int, "
        "idordentrabajocab_a long, site_destino string")
    orders = spark.createDataFrame(
        [(100, "OT1", 1, 1, None, 1, T(2025, 2, 1)), (200, "OT2", 2, 2, 20, 1, T(2025, 2, 1)),
         (300, "OT3", 3, 3, 30, 1, T(2025, 2, 1)), (400, "OT4", 6, 4, 40, 1, T(2025, 2, 1)),
         (101, "OT0", 1, 1, None, 1, T(2025, 2, 1))],
        "id_orden_trab_cab long, id_orden_trab_fis_cab string, ot_idtipoequip int, ot_bomba long, "
        "idordenfabricab_otc long, ot_estado_general int, ot_fech_sist timestamp_ntz")
    fab = spark.createDataFrame([(20, "F20"), (30, "F30"), (40, "F40")], "idordenfabricab long, correorden string")
    links = spark.createDataFrame([(20, 1), (30, 2), (30, 3)], "idordenfabricab_so long, seqaprodet_spd_so long")
    req_lines = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "seqaprodet_spd long, seqaprocab_spd long")
    reqs = spark.createDataFrame([(1,), (2,), (3,)], "seqaprocab_sp long")
    features = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "seqaprocab_sfbo long, idtipofabri_sfbo int")
    codes = table(spark, "ma00", {"SEQMA00": 9, "clasif": "MTTESTAOT", "codigo": "1", "nombre": "abierta"},
                  {"SEQMA00": 8, "clasif": "MTTODESTADET", "codigo": "1", "nombre": "pendiente"})
    return assets, orders, fab, links, req_lines, reqs, features, codes


def test_work_order_classes(spark):
    assets, orders, fab, links, req_lines, reqs, features, codes = _maintenance_inputs(spark)
    scope = maintenance.in_scope_work_orders(assets, orders)
    got = sorted(maintenance.dim_work_order(scope, fab, links, req_lines, reqs, features, codes).collect())
    assert got == [(100, "OT1", "RB", "REPARACION", "ABIERTA"), (200, "OT2", "FB", "CORRIENTE", "ABIERTA"),
                   (300, "OT3", "RT", "VENTA", "ABIERTA"), (400, "OT4", None, "VENTA", "ABIERTA")]


def test_only_current_recent_orders_of_the_main_site_are_in_scope(spark):
    assets = table(spark, "activos", {"idactivos": 1, "idordentrabajocab_a": 10, "site_destino": "001 "},
                   {"idactivos": 2, "idordentrabajocab_a": 20, "site_destino": "002"},
                   {"idactivos": 3, "idordentrabajocab_a": 30, "site_destino": "001"},
                   {"idactivos": 4, "idordentrabajocab_a": 10, "site_destino": "001"},
                   {"idactivos": 5, "site_destino": "001"}, {"idactivos": 6, "idordentrabajocab_a": 60})
    orders = table(spark, "orden_trabajo_cab", *[
        {"id_orden_trab_cab": order, "ot_bomba": asset, "ot_fech_sist": at} for order, asset, at in [
            (10, 1, T(2025, 1, 1)), (9, 1, T(2026, 1, 1)), (20, 2, T(2026, 1, 1)), (30, 3, T(2024, 12, 31, 23, 59)),
            (50, 5, T(2026, 1, 1)), (60, 6, T(2026, 1, 1)), (70, None, T(2026, 1, 1))]])
    scope = maintenance.in_scope_work_orders(assets, orders)
    assert [(r.idactivos, r.id_orden_trab_cab) for r in scope.collect()] == [(1, 10)]


def test_maintenance_lines(spark):
    assets, orders, *_, codes = _maintenance_inputs(spark)
    lines = spark.createDataFrame([(1, 100, 5, None, D("2"), None), (2, 101, 5, 1, D("1"), D("1"))],
                                  "id_orden_trabajo_det long, id_orden_trab_cab long, otd_prdiddet long, "
                                  "otd_idestadodet int, otd_cantidad decimal(18,2), otd_cnt_atendida decimal(18,2)")
    scope = maintenance.in_scope_work_orders(assets, orders)
    got = maintenance.fact_maintenance(scope, lines, codes).collect()
    assert got == [(1, 20250201, 100, 8, 5, 1, D("2.00"), D("0.00"))]  # order 101 is not its asset's current


def test_hot_product_partition_is_split(spark):
    """A third of the movement lines on one product: with broadcasts off, the
    product join runs as a sort-merge join whose hot partition adaptive
    execution splits, and every line is still kept."""
    from pyspark.sql import functions as F
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        n = 60000
        code = F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise((F.col("id") % 500).cast("string"))
        moves = spark.range(n).select(
            F.col("id").alias("IdDetGuia"), (F.col("id") % 100).alias("IdCabGuia"),
            *[F.lit(None).cast("long").alias(c) for c in ("IdDetGuiaExt", "SEQLIQ", "seqaprodet_de10")],
            F.lit(None).cast("timestamp_ntz").alias("FCHMOV"), code.alias("Y10001"),
            F.lit(1).cast("decimal(18,2)").alias("Y10079"))
        notes = spark.range(100).select(F.col("id").alias("IdCabGuia"), F.lit("I").alias("Y10004"),
                                        F.lit(1).alias("Y10075"))
        products = (spark.range(500).select(F.col("id").alias("SEQMA04"), F.col("id").cast("string").alias("Y04001"))
                    .unionByName(spark.createDataFrame([(9999, "HOT")], "SEQMA04 long, Y04001 string")))
        ledger = inventory.fact_stock_movements(moves, notes, products, empty(spark, "ma00"))
        assert len(ledger.collect()) == n
        plan = ledger._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
