"""Runnable jobs over an ERP extract folder.

Each job takes a session and the folder holding the extract's Parquet tables
(``<folder>/<table>.parquet``) and returns a DataFrame. Warehouse loads
(dimensions and facts) clean their strings, write the exchange text as a new
table version that replaces the old one only once complete, record the rows
loaded, and return what the warehouse now holds. Analytical building blocks
return their rows directly.

``warehouse_dir`` defaults to a fresh folder under the cluster's checkpoint
folder, which suits one-off runs; scheduled refreshes pass the warehouse root.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import in_year_band, since
from starloom.functions.fingerprint import fingerprint
from starloom.operators.aggregates import max_attributes
from starloom.operators.changes import predicate_delete as delete_rows
from starloom.operators.columns import project_mapping, rename_columns
from starloom.plans import approvals, inventory, maintenance, masters, purchasing, stock, supplier_profile, sync
from starloom.session import new_scratch_path
from starloom.sources.delimited import export_delimited, read_delimited
from starloom.sources.erp import ErpExtract, erp_schema
from starloom.sources.scan import parquet_query_scan
from starloom.sources.warehouse import LoadReport, TableStore, observed_write
from starloom.functions.text import clean_string_columns

log = logging.getLogger(__name__)

# Default run parameters of the scheduled jobs; every job takes them as arguments.
PURCHASES_AS_OF = dt.date(2026, 6, 15)
CALENDAR_BAND_AS_OF = dt.date(2027, 6, 30)
PUMP_TEXT = "bomba"
RECENT_MOVEMENTS_SINCE = dt.date(2026, 1, 1)


def warehouse_store(spark: SparkSession, warehouse_dir: str | None) -> TableStore:
    """The delimited-text warehouse under ``warehouse_dir`` (or a fresh scratch folder)."""
    return TableStore(spark, warehouse_dir or new_scratch_path(spark, "warehouse"), fmt="delimited")


def publish(store: TableStore, name: str, df: DataFrame) -> tuple[DataFrame, LoadReport]:
    """Replace a warehouse table with ``df`` and return its new rows and the load report.

    ``df`` must already be cleaned for exchange (every builder cleans its
    output); cleaning twice is not a no-op, since a replaced character at a
    value's edge becomes a space that a second pass would strip.
    """
    report = store.replace(name, df)
    log.info("loaded %s rows into %s in %.2fs", report.rows_loaded, name, report.seconds)
    return store.read(name, df.schema), report


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def _dimension(spark, name, df, warehouse_dir):
    rows, _ = publish(warehouse_store(spark, warehouse_dir), name, df)
    return rows


def dim_currency(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimMoneda", masters.dim_currency(erp.ma00), warehouse_dir)


def dim_payment_method(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimFormaPago", masters.dim_payment_method(erp.ma00), warehouse_dir)


def dim_project_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimTipoProyecto", masters.dim_project_type(erp.ma00), warehouse_dir)


def dim_movement_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimTipoMovimiento", masters.dim_movement_type(erp.ma00), warehouse_dir)


def dim_work_item_status(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimEstadoItemOt", masters.dim_work_item_status(erp.ma00), warehouse_dir)


def dim_supplier(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimProveedor", masters.dim_supplier(erp.ma02), warehouse_dir)


def dim_requisition_type(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return _dimension(spark, "DimTipoRequerimiento",
                      masters.dim_requisition_type(erp.almpedidocab, erp.comaproreqcab), warehouse_dir)


def dim_equipment(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    scope = maintenance.in_scope_work_orders(erp.activos, erp.orden_trabajo_cab)
    return _dimension(spark, "DimEquipoBomba", maintenance.dim_equipment(scope, erp.ma00), warehouse_dir)


def dim_calendar(spark: SparkSession, source_dir: str | None = None,
                 warehouse_dir: str | None = None) -> DataFrame:
    """The warehouse calendar; it needs no source table."""
    return _dimension(spark, "DimTiempo", masters.dim_calendar(spark), warehouse_dir)


# --------------------------------------------------------------------------
# Facts
# --------------------------------------------------------------------------

def fact_purchases(spark: SparkSession, source_dir: str, as_of: dt.date | str = PURCHASES_AS_OF,
                   warehouse_dir: str | None = None) -> DataFrame:
    """Repair received quantities, rebuild the purchasing fact and load it."""
    tables = ErpExtract(spark, source_dir).tables([
        "almpedidocab", "comaproreqcab", "comaproreqdet", "niveles", "ca20", "de20", "ca10", "de10", "ma50", "ma04", "ma02", "ma00"])
    fact = purchasing.fact_purchases(*tables.values(), as_of)
    rows, _ = publish(warehouse_store(spark, warehouse_dir), "FactCompras", fact)
    return rows


def fact_stock_movements(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    fact = inventory.fact_stock_movements(erp.de10, erp.ca10, erp.ma04, erp.ma00)
    rows, _ = publish(warehouse_store(spark, warehouse_dir), "FactKardex", fact)
    return rows


def fact_maintenance(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    scope = maintenance.in_scope_work_orders(erp.activos, erp.orden_trabajo_cab)
    fact = maintenance.fact_maintenance(scope, erp.orden_trabajo_det, erp.ma00)
    rows, _ = publish(warehouse_store(spark, warehouse_dir), "FactMantenimiento", fact)
    return rows


# --------------------------------------------------------------------------
# Purchasing building blocks
# --------------------------------------------------------------------------

def repair_received_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = ErpExtract(spark, source_dir).tables(["de20", "ca20", "de10", "ca10"])
    return purchasing.repair_received_quantity(*tables.values())


def write_back_received_quantities(store: TableStore, table: str, po_headers: DataFrame, movement_lines: DataFrame,
                                   notes: DataFrame) -> LoadReport:
    """Correct the received quantities in a stored table of order lines.

    Only changed lines are passed on; the old copy stays current if the update fails.
    """
    stored = store.read(table, erp_schema("de20"))
    changes = purchasing.received_quantity_changes(stored, po_headers, movement_lines, notes)
    return sync.update_by_key(store, table, changes, ["Y20005"])


def repair_write_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct the received quantities in a stored copy of the order lines, and return that copy."""
    erp = ErpExtract(spark, source_dir)
    store = TableStore(spark, new_scratch_path(spark, "order-lines"))
    store.replace("order_lines", erp.de20)
    write_back_received_quantities(store, "order_lines", erp.ca20, erp.de10, erp.ca10)
    return store.read("order_lines", erp.de20.schema)


def purchase_inbox_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchasing.purchase_inbox_dates(ErpExtract(spark, source_dir).niveles)


def purchase_first_receipt(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_first_receipt(erp.de10, erp.ca10)


def purchase_day_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_day_rate(erp.comaproreqcab, erp.ma50)


def purchase_request_scope(spark: SparkSession, source_dir: str,
                           as_of: dt.date | str = PURCHASES_AS_OF) -> DataFrame:
    return purchasing.purchase_request_scope(ErpExtract(spark, source_dir).almpedidocab, as_of)


def purchase_current_step_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_current_step_lines(erp.comaproreqdet, erp.niveles)


def purchase_line_values(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_line_values(erp.comaproreqdet, erp.de20)


def purchase_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_dimension_keys(erp.comaproreqdet, erp.de20, erp.ca20, erp.ma04,
                                              erp.ma02, erp.ma00)


def purchase_order_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_order_attributes(erp.comaproreqdet, erp.comaproreqcab, erp.de20, erp.ca20)


def purchase_inbox_window(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_inbox_window(erp.comaproreqdet, erp.comaproreqcab, erp.de20, erp.ca20,
                                            erp.niveles)


def po_line_movement_sums(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.po_line_movement_sums(erp.de20, erp.de10, erp.ca10)


def over_received_po_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.over_received_po_lines(erp.de20, erp.ca20)


def replacement_links(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.replacement_links(erp.de10, erp.ca10)


def requisition_lines_without_po(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.requisition_lines_without_po(erp.comaproreqdet, erp.de20)


def supplier_lead_times(spark: SparkSession, source_dir: str,
                        as_of: dt.date | str = PURCHASES_AS_OF) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.supplier_lead_times(erp.almpedidocab, erp.comaproreqcab, erp.comaproreqdet, erp.niveles,
                                          erp.ca20, erp.de20, erp.ca10, erp.de10, erp.ma02, as_of)


def purchase_spend_local(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return purchasing.purchase_spend_local(erp.comaproreqdet, erp.comaproreqcab, erp.de20, erp.ca20, erp.ma50)


def supplier_year_profile(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Store the monthly summaries, and return the profiles that follow from them."""
    erp = ErpExtract(spark, source_dir)
    store = TableStore(spark, warehouse_dir or new_scratch_path(spark, "supplier-months"))
    summaries = supplier_profile.monthly_summaries(erp.de20, erp.ca20)
    store.replace("supplier_months", summaries)
    return supplier_profile.supplier_year_profile(store.read("supplier_months", summaries.schema))


def approval_state_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approvals.approval_state_by_month(ErpExtract(spark, source_dir).niveles)


def step_max_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per requisition line, the largest approver, status and step time, independently."""
    steps = ErpExtract(spark, source_dir).niveles
    return max_attributes(steps, ["SEQAPRODET"], {"usuario": "max_usuario", "Estado": "max_estado",
                                                  "fechaModi": "last_step_at"})


def header_latest_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each requisition header with the latest step time over all its lines.

    Step times are reduced per line first and per header second, so no join
    multiplies rows; headers without lines or steps keep a NULL.
    """
    erp = ErpExtract(spark, source_dir)
    per_line = erp.niveles.groupBy("SEQAPRODET").agg(F.max("fechaModi").alias("line_last"))
    per_header = (erp.comaproreqdet.select("SEQAPRODET", "SEQAPROCAB")
                  .join(per_line, "SEQAPRODET")
                  .groupBy("SEQAPROCAB").agg(F.max("line_last").alias("last_step_at")))
    return (erp.comaproreqcab.select("SEQAPROCAB")
            .join(per_header, "SEQAPROCAB", "left")
            .select("SEQAPROCAB", "last_step_at"))


# --------------------------------------------------------------------------
# Inventory building blocks
# --------------------------------------------------------------------------

def stock_card_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return inventory.stock_card_balance(erp.de10, erp.ca10)


def stock_layers_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return stock.stock_layers_fifo(erp.de10, erp.ca10)


def stockout_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return stock.stockout_periods(erp.de10, erp.ca10)


def replacement_origins(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return stock.replacement_origins(erp.de10, erp.ca10)


def product_abc_class(spark: SparkSession, source_dir: str, as_of: dt.date | str = PURCHASES_AS_OF) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return stock.product_abc_class(erp.ma04, erp.de10, erp.ca10, as_of)


def note_reason_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    erp = ErpExtract(spark, source_dir)
    return inventory.note_reason_labels(erp.ca10, erp.ma00)


def products_matching_text(spark: SparkSession, source_dir: str, text: str = PUMP_TEXT) -> DataFrame:
    return inventory.products_matching_text(ErpExtract(spark, source_dir).ma04, text)


# --------------------------------------------------------------------------
# Generic table operations on extract tables
# --------------------------------------------------------------------------

def clean_text_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product master with every string column cleaned for exchange."""
    return clean_string_columns(ErpExtract(spark, source_dir).ma04)


def delimited_export(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the product master, write it as delimited text to a new folder and
    return what reads back from that folder."""
    target_dir = target_dir or new_scratch_path(spark, "export/ma04")
    cleaned = export_delimited(ErpExtract(spark, source_dir).ma04, target_dir)
    return read_delimited(spark, target_dir, cleaned.schema)


def load_audit(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the movement lines to a new location; report the rows the write carried."""
    target_dir = target_dir or new_scratch_path(spark, "audit/de10")
    df = ErpExtract(spark, source_dir).de10
    report = observed_write(df, lambda d: d.write.mode("errorifexists").parquet(target_dir),
                            "de10", target_dir)
    return spark.createDataFrame([(report.table_name, report.rows_loaded)],
                                 "table_name string, rows_loaded bigint")


def rename_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with ordered and received quantity names swapped, product code renamed."""
    return rename_columns(ErpExtract(spark, source_dir).de20,
                          {"Y20084": "RECIBIDO", "RECIBIDO": "Y20084", "Y20001": "product_code"})


def project_mapping_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement lines reduced to four renamed columns."""
    return project_mapping(ErpExtract(spark, source_dir).de10,
                           [("IdDetGuia", "movement_line_id"), ("FCHMOV", "moved_at"),
                            ("Y10001", "product_code"), ("Y10079", "quantity")])


def row_fingerprint(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with a fingerprint of product, delivery date, received quantity, status."""
    de20 = ErpExtract(spark, source_dir).de20
    return de20.select("Y20005", fingerprint(de20, ["Y20001", "FCHENTREGA", "RECIBIDO", "Estado"])
                       .alias("fingerprint"))


def requests_year_band(spark: SparkSession, source_dir: str,
                       as_of: dt.date | str = CALENDAR_BAND_AS_OF) -> DataFrame:
    """Requests whose calendar year lies within two years of as_of's year."""
    req = ErpExtract(spark, source_dir).almpedidocab
    return req.where(in_year_band("FCHEDIT", as_of, 2)).select("SEQPEDCAB", "FCHEDIT")


def source_query_scan(spark: SparkSession, source_dir: str,
                      first_day: dt.date | str = RECENT_MOVEMENTS_SINCE) -> DataFrame:
    """Recent movement lines, filtered and projected inside the scan with declared types."""
    erp = ErpExtract(spark, source_dir)
    return parquet_query_scan(spark, erp.path("de10"), erp_schema("de10"), since("FCHMOV", first_day),
                              ["IdDetGuia", "IdCabGuia", "FCHMOV", "Y10001", "Y10079"])


def predicate_delete(spark: SparkSession, source_dir: str,
                     threshold: str = "1000.00") -> DataFrame:
    """Movement lines left after deleting those whose quantity exceeds ``threshold``.

    A NULL quantity makes the test unknown, and such rows stay.
    """
    de10 = ErpExtract(spark, source_dir).de10
    return delete_rows(de10, F.col("Y10079") > F.lit(threshold).cast("decimal(18,2)"))
