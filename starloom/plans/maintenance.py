"""Maintenance star: pump equipment, work orders and the parts consumed by them.

All three tables share one scope, built once: a work order is in scope when
its pump is an asset whose current work order it is, it was registered on or
after the cut-off date, and the asset's destination site is the main site. An
asset's other work orders therefore drop out.

Inputs use the source's column names:

* assets: ``idactivos, codsmg, modelo, potencia, marca, categoria,
  idordentrabajocab_a`` (current work order), ``site_destino``;
* work orders: ``id_orden_trab_cab, id_orden_trab_fis_cab`` (number),
  ``ot_idtipoequip, ot_bomba`` (asset), ``idordenfabricab_otc`` (fabrication
  order), ``ot_estado_general, ot_fech_sist``;
* work-order lines: ``id_orden_trabajo_det, id_orden_trab_cab, otd_prdiddet``
  (product id), ``otd_idestadodet, otd_cantidad, otd_cnt_atendida``;
* fabrication orders ``idordenfabricab, correorden``; their request links
  ``idordenfabricab_so, seqaprodet_spd_so``; production request lines
  ``seqaprodet_spd, seqaprocab_spd``; production requests ``seqaprocab_sp``;
  request features ``seqaprocab_sfbo, idtipofabri_sfbo``.

Numeric attribute ids are matched to code-table rows by the integer value of
the code. The request features of a work order are reduced to their maximum
before being joined back, so no join multiplies work orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import code_equals, int_code
from starloom.functions.dates import date_key, since
from starloom.functions.text import clean_string_columns
from starloom.operators.joins import code_class

SCOPE_SINCE = dt.date(2025, 1, 1)
MAIN_SITE = "001"

# Equipment attribute -> code-table class of its label.
EQUIPMENT_LABELS = [("categoria", "PLATIPBO", "TipoEquipo"), ("potencia", "PLAPOTEN", "PotenciaEquipo"),
                    ("marca", "PLAMARC", "MarcaEquipo"), ("modelo", "PLAMODE", "ModeloEquipo")]
WORK_ORDER_STATUS_CLASS = "MTTESTAOT"
WORK_ITEM_STATUS_CLASS = "MTTODESTADET"

# Work-order type codes 1-5 and their labels; other codes have no label.
WORK_ORDER_TYPES = {1: "RB", 2: "FB", 3: "RT", 4: "RM", 5: "FT"}
REPAIR, CURRENT, SALE = "REPARACION", "CORRIENTE", "VENTA"
CURRENT_FABRICATION_TYPE = 1


def in_scope_work_orders(assets: DataFrame, work_orders: DataFrame,
                         first_day: dt.date | str = SCOPE_SINCE, site: str = MAIN_SITE) -> DataFrame:
    """Work orders that are the current order of their main-site asset, since ``first_day``.

    Returns the work-order columns plus the asset's columns.
    """
    wo = work_orders.where(since("ot_fech_sist", first_day))
    asset = assets.where(code_equals("site_destino", site))
    return wo.join(asset, (wo["ot_bomba"] == asset["idactivos"])
                   & (asset["idordentrabajocab_a"] == wo["id_orden_trab_cab"]))


def _labels(codes: DataFrame, clasif: str, active_only: bool) -> DataFrame:
    return code_class(codes, clasif, active_only).select(
        int_code("codigo").alias("code"), "SEQMA00", "nombre").where(F.col("code").isNotNull())


def dim_equipment(scope: DataFrame, codes: DataFrame) -> DataFrame:
    """In-scope pumps with upper-cased code and their type, power, brand and model labels."""
    out = scope.select("idactivos", "codsmg", *[a for a, _, _ in EQUIPMENT_LABELS])
    for attr, clasif, name in EQUIPMENT_LABELS:
        lab = _labels(codes, clasif, active_only=True).select(
            F.col("code").alias(f"{attr}_code"), F.upper("nombre").alias(name))
        out = out.join(lab, out[attr] == lab[f"{attr}_code"], "left")
    return clean_string_columns(out.select(
        F.col("idactivos").alias("IdEquipoBomba"), F.upper("codsmg").alias("CodigoEquipo"),
        *[name for _, _, name in EQUIPMENT_LABELS]))


def work_order_type(code) -> F.Column:
    expr = None
    for k, label in WORK_ORDER_TYPES.items():
        expr = F.when(code == k, F.lit(label)) if expr is None else expr.when(code == k, F.lit(label))
    return expr


def fabrication_type_per_order(order_requests: DataFrame, request_lines: DataFrame,
                               requests: DataFrame, request_features: DataFrame) -> DataFrame:
    """Largest fabrication type among the production requests of each fabrication order."""
    chain = (order_requests
             .join(request_lines, order_requests["seqaprodet_spd_so"] == request_lines["seqaprodet_spd"])
             .join(requests, request_lines["seqaprocab_spd"] == requests["seqaprocab_sp"])
             .join(request_features, requests["seqaprocab_sp"] == request_features["seqaprocab_sfbo"]))
    return chain.groupBy(F.col("idordenfabricab_so").alias("fab_order")).agg(
        F.max("idtipofabri_sfbo").alias("max_fabrication_type"))


def dim_work_order(scope: DataFrame, fabrication_orders: DataFrame, order_requests: DataFrame,
                   request_lines: DataFrame, requests: DataFrame, request_features: DataFrame,
                   codes: DataFrame) -> DataFrame:
    """In-scope work orders with type, repair/current/sale class and status.

    Orders without an equipment type are left out; a type outside 1-5 keeps
    the row with no label. The class is repair when the fabrication order is
    missing or has no number, current when the largest fabrication type of its
    requests is 1, and sale otherwise (including no request at all).
    """
    typed = scope.where(F.col("ot_idtipoequip").isNotNull())
    fab = fabrication_orders.select(F.col("idordenfabricab").alias("fab_id"), "correorden")
    kinds = fabrication_type_per_order(order_requests, request_lines, requests, request_features)
    status = _labels(codes, WORK_ORDER_STATUS_CLASS, active_only=False).select(
        F.col("code").alias("status_code"), F.upper("nombre").alias("EstadoOT"))
    joined = (typed.join(fab, typed["idordenfabricab_otc"] == fab["fab_id"], "left")
              .join(kinds, F.col("fab_id") == kinds["fab_order"], "left")
              .join(status, typed["ot_estado_general"] == status["status_code"]))
    klass = (F.when(F.col("correorden").isNull(), F.lit(REPAIR))
             .when(F.col("max_fabrication_type") == CURRENT_FABRICATION_TYPE, F.lit(CURRENT))
             .otherwise(F.lit(SALE)))
    return clean_string_columns(joined.select(
        F.col("id_orden_trab_cab").alias("IdDimOrdenTrabajo"),
        F.col("id_orden_trab_fis_cab").alias("NroOrdenTrabajo"),
        work_order_type(F.col("ot_idtipoequip")).alias("TipoOT"),
        klass.alias("ClasdificacionOt"),
        F.col("EstadoOT")))


def fact_maintenance(scope: DataFrame, work_order_lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Parts requested and supplied per line of an in-scope work order.

    A line without a status counts as status code 1; a missing supplied
    quantity counts as 0. Lines whose status code has no code row drop out.
    """
    status = _labels(codes, WORK_ITEM_STATUS_CLASS, active_only=False).select(
        F.col("code").alias("item_status_code"), F.col("SEQMA00").alias("IdDimEstadoItemOt"))
    orders = scope.select(F.col("id_orden_trab_cab").alias("wo_id"), "ot_fech_sist", "idactivos")
    lines = work_order_lines.join(orders, work_order_lines["id_orden_trab_cab"] == orders["wo_id"])
    lines = lines.join(status, F.coalesce(lines["otd_idestadodet"], F.lit(1)) == status["item_status_code"])
    return lines.select(
        F.col("id_orden_trabajo_det").alias("IdFactMantenimiento"),
        date_key("ot_fech_sist").alias("IdDimFechaRegistro"),
        F.col("id_orden_trab_cab").alias("IdDimOrdenTrabajo"),
        F.col("IdDimEstadoItemOt"),
        F.col("otd_prdiddet").alias("IdDimProducto"),
        F.col("idactivos").alias("IdEquipoBomba"),
        F.col("otd_cantidad").cast("decimal(18,2)").alias("CantidadSolicitada"),
        F.coalesce(F.col("otd_cnt_atendida"), F.lit(0)).cast("decimal(18,2)").alias("CantidadAtendida"))
