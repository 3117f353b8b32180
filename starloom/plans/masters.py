"""Master-data dimensions of the purchasing, inventory and maintenance marts.

Each builder is a pure function from source DataFrames to the dimension, with
the warehouse's column names and types. Labels are upper-cased with the full
Unicode mapping and every string output is cleaned for the exchange format.
Code-table dimensions read one class of the shared code table; classes are
compared ignoring case and trailing spaces, like the source database does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.codes import code_equals, code_key, int_code
from starloom.functions.dates import calendar_columns
from starloom.functions.text import clean_string_columns, concat_names, normalize_label
from starloom.operators.joins import code_class
from starloom.operators.sets import union_unknown_member

# Code-table classes read by the dimensions.
CURRENCY_CLASS = "0002"
UNIT_CLASS = "0003"
INBOUND_REASON_CLASS = "0004"
OUTBOUND_REASON_CLASS = "0005"
PAYMENT_CLASS = "FPAGO"
PROJECT_TYPE_CLASS = "TIPROYECTLOG"
WORK_ITEM_STATUS_CLASS = "MTTODESTADET"

# Label of the member added for "no value" keys.
UNKNOWN_LABEL = "SIN ASIGNAR"

# Requisition origin labels by origin code; any other code is a general purchase.
REQUISITION_ORIGIN_LABELS = {
    1: "SUGERIDO DE COMPRAS",
    2: "CRONOGRAMA DE ENTREGA",
    3: "CONTRATO MARCO",
    4: "CONTRATO PROVEEDOR",
}
GENERAL_PURCHASE_LABEL = "COMPRA GENERAL"

CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)


def dim_currency(codes: DataFrame) -> DataFrame:
    """Active currencies: id, upper-cased description and symbol as stored."""
    return clean_string_columns(
        code_class(codes, CURRENCY_CLASS, active_only=True).select(
            F.col("SEQMA00").alias("IdDimMoneda"),
            F.upper("descrip").alias("DescripcionMoneda"),
            F.col("nombre").alias("Simbolo")))


def dim_payment_method(codes: DataFrame) -> DataFrame:
    """Every payment-method code row, active or not, with its upper-cased name."""
    return clean_string_columns(
        code_class(codes, PAYMENT_CLASS).select(
            F.col("SEQMA00").alias("IdDimFormaPago"),
            normalize_label("nombre").alias("DescripcionFormaPago")))


def dim_project_type(codes: DataFrame) -> DataFrame:
    """Project types keyed by the integer value of their code, plus (0, SIN ASIGNAR).

    Duplicate whole rows are dropped before cleaning, so a real code 0 with
    another name stays beside the unknown member.
    """
    rows = code_class(codes, PROJECT_TYPE_CLASS).select(
        int_code("codigo").alias("IdDimTipoProyecto"),
        F.upper("nombre").alias("DescripcionTipoProyecto"))
    return clean_string_columns(union_unknown_member(rows, [0, UNKNOWN_LABEL]))


def dim_movement_type(codes: DataFrame) -> DataFrame:
    """Inbound (``I``) and outbound (``S``) reason codes with their description."""
    cls = code_key("clasif")
    rows = codes.where(cls.isin(INBOUND_REASON_CLASS, OUTBOUND_REASON_CLASS))
    return clean_string_columns(rows.select(
        F.col("SEQMA00").alias("IdDimTipoMovimiento"),
        F.when(cls == INBOUND_REASON_CLASS, F.lit("I")).otherwise(F.lit("S")).alias("TipoMovimiento"),
        normalize_label("descrip").alias("DescripcionMovimiento")))


def dim_work_item_status(codes: DataFrame) -> DataFrame:
    """Work-order line statuses, active or not, with upper-cased names."""
    return clean_string_columns(
        code_class(codes, WORK_ITEM_STATUS_CLASS).select(
            F.col("SEQMA00").alias("IdDimEstadoItemOt"),
            F.upper("nombre").alias("DescripcionEstadoItemOt")))


def dim_supplier(suppliers: DataFrame) -> DataFrame:
    """Every supplier with upper-cased, trimmed tax id and business name."""
    return clean_string_columns(suppliers.select(
        F.col("cod_prov").alias("IdDimProveedor"),
        normalize_label("Y02011").alias("RUC"),
        normalize_label("Y02002").alias("RazonSocial")))


def dim_product(products: DataFrame, families: DataFrame, codes: DataFrame) -> DataFrame:
    """Products with a known family and unit of measure.

    The family is the one whose ``ARBOL_ID`` equals the product's family id,
    or its fallback family id when the first is NULL (an unknown first id does
    not fall back). The unit is the unit-class code equal to the product's
    unit code. Products lacking either are left out.
    """
    units = code_class(codes, UNIT_CLASS).select(
        code_key("codigo").alias("unit_key"), F.col("descrip").alias("unit_descrip"))
    fams = families.select(F.col("ARBOL_ID").alias("family_id"),
                           F.col("descrip").alias("family_descrip"))
    joined = (products
              .join(fams, F.coalesce(products["Y04031"], products["arbol_id"]) == fams["family_id"])
              .join(units, code_key(products["Y04033"]) == units["unit_key"]))
    return clean_string_columns(joined.select(
        F.col("SEQMA04").alias("IdDimProducto"),
        F.col("Y04001").alias("CodigoProducto"),
        F.col("Y04002").alias("DescripcionProducto"),
        normalize_label("family_descrip").alias("FamiliaProducto"),
        normalize_label("unit_descrip").alias("MedidaProducto")))


def requisition_origin_label(code) -> F.Column:
    expr = None
    for k, label in REQUISITION_ORIGIN_LABELS.items():
        expr = (F.when(code == k, F.lit(label)) if expr is None
                else expr.when(code == k, F.lit(label)))
    return expr.otherwise(F.lit(GENERAL_PURCHASE_LABEL))


def dim_requisition_type(requests: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct origin codes (NULL read as 0) of requisitions on parts requests."""
    parts = requests.where(code_equals("SERVREPUESTO", "R")).select("SEQPEDCAB")
    origin = F.coalesce(F.col("id_origen_rq_ma00"), F.lit(0)).cast("int")
    codes = (headers.join(parts, "SEQPEDCAB", "left_semi")
             .select(origin.alias("IdDimTipoRequerimiento")).distinct())
    return clean_string_columns(codes.select(
        "IdDimTipoRequerimiento",
        requisition_origin_label(F.col("IdDimTipoRequerimiento")).alias("DescripcionTipoRequerimiento")))


def dim_site(sites: DataFrame) -> DataFrame:
    """Sites (``Y06001`` code, ``Y06002`` name) with the upper-cased, trimmed name."""
    return clean_string_columns(sites.select(
        F.col("Y06001").alias("IdDimSite"),
        normalize_label("Y06002").alias("DescripcionSite")))


def dim_staff(staff: DataFrame, job_title: str = "-") -> DataFrame:
    """Staff (``id_personal``, ``nombres``, ``apellidos``) with the full name, plus
    the unknown member (0, SIN ASIGNAR). Missing name parts read as empty."""
    rows = staff.select(
        F.col("id_personal").cast("long").alias("IdDimPersonal"),
        normalize_label(concat_names("nombres", "apellidos")).alias("NombreApellido"),
        F.lit(job_title).alias("Cargo"))
    return clean_string_columns(union_unknown_member(rows, [0, UNKNOWN_LABEL, job_title]))


def dim_purchase_flow(flows: DataFrame) -> DataFrame:
    """Purchase flows (``SEQPROCESO``, ``DESCRIPCION``) with upper-cased descriptions."""
    return clean_string_columns(flows.select(
        F.col("SEQPROCESO").cast("int").alias("IdDimFlujoCompra"),
        normalize_label("DESCRIPCION").alias("DescripcionFlujoCompra")))


def dim_purchase_status(statuses: DataFrame) -> DataFrame:
    """Distinct purchase statuses (``IdEstados``, ``Nombre``) with upper-cased names."""
    return clean_string_columns(statuses.select(
        F.col("IdEstados").cast("int").alias("IdDimEstadoCompra"),
        normalize_label("Nombre").alias("DescripcionEstadoCompra")).distinct())


def dim_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                 end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` with the twelve calendar columns."""
    n_days = (end - start).days + 1
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    return clean_string_columns(days.select(*calendar_columns(F.col("day"))))
