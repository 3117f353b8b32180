"""Refreshing the warehouse: dimensions first, then the facts that use them.

``sources`` maps source table names to DataFrames: the ERP tables under their
extract names (``ma00``, ``de20``...) plus the master and maintenance tables a
mart needs (see ``PURCHASING_SOURCES`` and ``WAREHOUSE_SOURCES``).

Dimensions do not depend on each other, so their loads are submitted
together from a small thread pool and Spark schedules their jobs side by side;
facts start once every dimension has loaded. Each table is written as a new
version that replaces the old one only when complete, and the refresh returns
one report row per table with the rows the write carried.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.audits import orphan_keys
from starloom.plans import inventory, maintenance, masters, purchasing
from starloom.sources.erp import ErpExtract
from starloom.sources.warehouse import LoadReport, TableStore

Builder = Callable[[Mapping[str, DataFrame]], DataFrame]

PURCHASING_DIMENSIONS: list[tuple[str, Builder]] = [
    ("DimProducto", lambda s: masters.dim_product(s["ma04"], s["families"], s["ma00"])),
    ("DimProveedor", lambda s: masters.dim_supplier(s["ma02"])),
    ("DimPersonal", lambda s: masters.dim_staff(s["staff"])),
    ("DimSite", lambda s: masters.dim_site(s["sites"])),
    ("DimMoneda", lambda s: masters.dim_currency(s["ma00"])),
    ("DimFormaPago", lambda s: masters.dim_payment_method(s["ma00"])),
    ("DimFlujoCompra", lambda s: masters.dim_purchase_flow(s["flows"])),
    ("DimEstadoCompra", lambda s: masters.dim_purchase_status(s["statuses"])),
    ("DimTipoProyecto", lambda s: masters.dim_project_type(s["ma00"])),
    ("DimTipoRequerimiento", lambda s: masters.dim_requisition_type(s["almpedidocab"], s["comaproreqcab"])),
]

PURCHASING_SOURCES = ["almpedidocab", "comaproreqcab", "comaproreqdet", "niveles", "ca20", "de20",
                      "ca10", "de10", "ma50", "ma04", "ma02", "ma00", "families", "staff", "sites",
                      "flows", "statuses"]

MAINTENANCE_SOURCES = ["activos", "orden_trabajo_cab", "orden_trabajo_det", "fabrication_orders",
                       "order_requests", "request_lines", "requests", "request_features"]
STOCK_SOURCES = ["ma08", "location_stock", "locations"]
WAREHOUSE_SOURCES = PURCHASING_SOURCES + MAINTENANCE_SOURCES + STOCK_SOURCES


def _purchases(s: Mapping[str, DataFrame], as_of) -> DataFrame:
    return purchasing.fact_purchases(
        s["almpedidocab"], s["comaproreqcab"], s["comaproreqdet"], s["niveles"], s["ca20"], s["de20"],
        s["ca10"], s["de10"], s["ma50"], s["ma04"], s["ma02"], s["ma00"], as_of)


def _scope(s: Mapping[str, DataFrame]) -> DataFrame:
    return maintenance.in_scope_work_orders(s["activos"], s["orden_trabajo_cab"])


def _other_dimensions(spark: SparkSession) -> list[tuple[str, Builder]]:
    return [
        ("DimTiempo", lambda s: masters.dim_calendar(spark)),
        ("DimTipoMovimiento", lambda s: masters.dim_movement_type(s["ma00"])),
        ("DimEstadoItemOt", lambda s: masters.dim_work_item_status(s["ma00"])),
        ("DimEquipoBomba", lambda s: maintenance.dim_equipment(_scope(s), s["ma00"])),
        ("DimOrdenTrabajo", lambda s: maintenance.dim_work_order(
            _scope(s), s["fabrication_orders"], s["order_requests"], s["request_lines"], s["requests"],
            s["request_features"], s["ma00"])),
    ]


def _load_all(store: TableStore, sources: Mapping[str, DataFrame],
              builders: list[tuple[str, Builder]], parallel: int) -> list[LoadReport]:
    def load(item):
        name, build = item
        return store.replace(name, build(sources))
    if parallel <= 1:
        return [load(b) for b in builders]
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        return list(pool.map(load, builders))


def _missing(sources: Mapping[str, DataFrame], needed: list[str]) -> None:
    absent = [n for n in needed if n not in sources]
    if absent:
        raise KeyError(f"sources lack {absent}")


def report_frame(spark: SparkSession, reports: list[LoadReport]) -> DataFrame:
    return spark.createDataFrame([(r.table_name, r.rows_loaded) for r in reports],
                                 "table_name string, rows_loaded bigint")


def purchasing_mart(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str,
                    as_of: dt.date | str, parallel: int = 4) -> DataFrame:
    """Refresh the ten purchasing dimensions, then repair received quantities and
    rebuild the purchasing fact. Returns rows loaded per table."""
    _missing(sources, PURCHASING_SOURCES)
    store = TableStore(spark, warehouse_dir, fmt="delimited")
    reports = _load_all(store, sources, PURCHASING_DIMENSIONS, parallel)
    reports.append(store.replace("FactCompras", _purchases(sources, as_of)))
    return report_frame(spark, reports)


def warehouse_refresh(spark: SparkSession, sources: Mapping[str, DataFrame], warehouse_dir: str,
                      as_of: dt.date | str, parallel: int = 4) -> DataFrame:
    """Refresh every dimension and fact of the purchasing, inventory and maintenance
    star schemas, dimensions first. Returns rows loaded per table."""
    _missing(sources, WAREHOUSE_SOURCES)
    store = TableStore(spark, warehouse_dir, fmt="delimited")
    reports = _load_all(store, sources, PURCHASING_DIMENSIONS + _other_dimensions(spark), parallel)
    facts: list[tuple[str, Builder]] = [
        ("FactCompras", lambda s: _purchases(s, as_of)),
        ("FactKardex", lambda s: inventory.fact_stock_movements(s["de10"], s["ca10"], s["ma04"], s["ma00"])),
        ("FactStockProducto", lambda s: inventory.fact_stock_available(
            s["ma08"], s["ma04"], s["location_stock"], s["locations"])),
        ("FactMantenimiento", lambda s: maintenance.fact_maintenance(
            _scope(s), s["orden_trabajo_det"], s["ma00"])),
    ]
    reports += _load_all(store, sources, facts, parallel)
    return report_frame(spark, reports)


def purchase_orphan_keys(sources: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Rows of the purchasing fact, per key column, whose key its dimension lacks."""
    _missing(sources, PURCHASING_SOURCES)
    return orphan_keys(_purchases(sources, as_of), {name: build(sources) for name, build in PURCHASING_DIMENSIONS})


def purchasing_mart_from_extract(spark: SparkSession, source_dir: str, warehouse_dir: str,
                                 as_of: dt.date | str, parallel: int = 4) -> DataFrame:
    """``purchasing_mart`` over an extract folder holding every source table."""
    sources = ErpExtract(spark, source_dir).tables(PURCHASING_SOURCES)
    return purchasing_mart(spark, sources, warehouse_dir, as_of, parallel)


def warehouse_refresh_from_extract(spark: SparkSession, source_dir: str, warehouse_dir: str,
                                   as_of: dt.date | str, parallel: int = 4) -> DataFrame:
    """``warehouse_refresh`` over an extract folder holding every source table."""
    sources = ErpExtract(spark, source_dir).tables(WAREHOUSE_SOURCES)
    return warehouse_refresh(spark, sources, warehouse_dir, as_of, parallel)
