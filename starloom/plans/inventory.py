"""Inventory facts: the stock-movement ledger and the available-stock snapshot.

The ledger keeps one row per movement line with a known note and product,
typed by the reason code of its note (inbound reasons for ``I`` notes,
outbound reasons otherwise) and linked to purchasing through the requisition
line, else the order line. Quantities are copied unsigned; both directions
are kept and no date filter applies.

Movement lines are the largest input and one consumable may hold a large
share of them. The product lookup is broadcast only when the planner's size
estimate (or, at run time, the measured shuffle size) is under the broadcast
threshold; otherwise it is a sort-merge join whose hot product partition
adaptive execution splits. No aggregation ever collects a product's lines.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.codes import code_equals, code_key, int_code
from starloom.functions.text import clean_string_columns, contains_ignoring_case, normalize_label

INBOUND_REASON_CLASS = "0004"
OUTBOUND_REASON_CLASS = "0005"
MAIN_WAREHOUSE = "001"
QUARANTINE_MARK = "CUARE"     # location names holding quarantined stock contain this
#: Movement lines, about, that one task sorts.
TASK_LINES = 250_000


def _reason_class(direction_col: str = "Y10004") -> F.Column:
    return F.when(code_key(direction_col) == "I", F.lit(INBOUND_REASON_CLASS)) \
            .otherwise(F.lit(OUTBOUND_REASON_CLASS))


def _reason_codes(codes: DataFrame, active_only: bool) -> DataFrame:
    rows = codes.where(code_key("clasif").isin(INBOUND_REASON_CLASS, OUTBOUND_REASON_CLASS))
    if active_only:
        rows = rows.where(F.col("estado") == 1)
    return rows.select(code_key("clasif").alias("reason_class"),
                       int_code("codigo").alias("reason_code"),
                       "SEQMA00", "descrip").where(F.col("reason_code").isNotNull())


def fact_stock_movements(movement_lines: DataFrame, notes: DataFrame, products: DataFrame,
                         codes: DataFrame) -> DataFrame:
    """The stock-movement ledger fact."""
    note = notes.select("IdCabGuia", "Y10075", _reason_class().alias("reason_class"))
    prod = products.select(code_key("Y04001").alias("product_key"), "SEQMA04")
    types = _reason_codes(codes, active_only=False).select(
        "reason_class", "reason_code", F.col("SEQMA00").alias("IdDimTipoMovimiento"))
    lines = (movement_lines.join(note, "IdCabGuia")
             .join(prod, code_key("Y10001") == prod["product_key"]))
    typed = lines.join(types, (lines["reason_class"] == types["reason_class"])
                       & (lines["Y10075"] == types["reason_code"]), "left")
    return typed.select(
        F.col("IdDetGuia").alias("IdFactKardex"),
        F.to_date("FCHMOV").alias("FechaMovimientoKardex"),
        F.col("SEQMA04").alias("IdDimProducto"),
        F.col("IdDimTipoMovimiento"),
        F.coalesce(F.col("seqaprodet_de10"), F.col("SEQLIQ")).alias("IdFactCompras"),
        F.col("Y10079").alias("CantidadKardex"))


def line_dealer(movement_lines: DataFrame) -> Callable[..., DataFrame]:
    """A function that deals rows over tasks by some keys, each task getting about ``TASK_LINES``.

    It is meant for frames with about as many rows as there are movement lines. So a task's memory does not grow with
    the table. Few lines are left to the planner, which then needs no more than a task for each core. Where a task holds its
    rows several times over, as for one sort after another, ``held`` is how many times; it then gets fewer rows.
    """
    tasks = -(-movement_lines.count() // TASK_LINES)
    few = tasks <= movement_lines.sparkSession.sparkContext.defaultParallelism

    def deal(frame: DataFrame, *keys: str, held: int = 1) -> DataFrame:
        return frame if few and held == 1 else frame.repartition(max(tasks, 1) * held, *keys)

    return deal


def product_movements(movement_lines: DataFrame, notes: DataFrame, deal: Callable[..., DataFrame]) -> DataFrame:
    """Movement lines with a product code: inbound quantities count up, outbound ones down, anything else as 0.

    ``product`` is the code in its comparison form, ``day`` the day of the movement. ``deal`` comes from ``line_dealer``.
    """
    direction = notes.select("IdCabGuia", code_key("Y10004").alias("direction"))
    signed = F.when(F.col("direction") == "I", F.col("Y10079")).when(F.col("direction") == "S", -F.col("Y10079"))
    return deal(movement_lines.where(F.col("Y10001").isNotNull()), "IdCabGuia").join(direction, "IdCabGuia", "left").select(
        "IdDetGuia", "Y10001", "FCHMOV", F.coalesce(signed, F.lit(0)).cast("decimal(18,2)").alias("movement"),
        code_key("Y10001").alias("product"), F.to_date("FCHMOV").alias("day"))


def stock_card_balance(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Every movement line of a product with the product's balance after it, in order of time and line id.

    A product may hold a large share of all lines, so running sums are taken within each of its days. Each day
    begins with a row of its own, which brings the balance that the day opens with.
    """
    deal = line_dealer(movement_lines)
    lines = product_movements(movement_lines, notes, deal)
    earlier_days = Window.partitionBy("product").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = deal(lines, "product", "day").groupBy("product", "day").agg(F.sum("movement").alias("moved"))
    opening = deal(days, "product").select(
        "product", "day", F.coalesce(F.sum("moved").over(earlier_days), F.lit(0)).cast("decimal(28,2)").alias("movement"),
        F.lit(False).alias("is_line"))
    so_far = F.sum("movement").over(Window.partitionBy("product", "day").orderBy("is_line", "FCHMOV", "IdDetGuia"))
    rows = lines.withColumn("is_line", F.lit(True)).unionByName(opening, allowMissingColumns=True)
    return deal(rows, "product", "day").withColumn("balance", so_far).where("is_line").select(
        "IdDetGuia", "Y10001", "FCHMOV", F.col("movement").cast("decimal(18,2)").alias("movement"),
        F.col("balance").cast("decimal(28,2)").alias("balance"))


def note_reason_labels(notes: DataFrame, codes: DataFrame) -> DataFrame:
    """Each note with the label of its reason among active codes of its direction's class."""
    labels = _reason_codes(codes, active_only=True)
    note = notes.select("IdCabGuia", "Y10075", _reason_class().alias("note_class"))
    joined = note.join(labels, (note["note_class"] == labels["reason_class"])
                       & (note["Y10075"] == labels["reason_code"]), "left")
    return clean_string_columns(joined.select(
        "IdCabGuia", "Y10075", normalize_label("descrip").alias("reason_label")))


def products_matching_text(products: DataFrame, text: str) -> DataFrame:
    """Products whose description contains ``text``, letter case ignored."""
    return products.where(contains_ignoring_case("Y04002", text)).select("SEQMA04", "Y04002")


def fact_stock_available(stock: DataFrame, products: DataFrame, location_stock: DataFrame,
                         locations: DataFrame, warehouse: str = MAIN_WAREHOUSE,
                         quarantine_mark: str = QUARANTINE_MARK) -> DataFrame:
    """On-hand and available stock per product in one warehouse.

    ``stock`` (``MA08PK``, ``Y08001`` product code, ``Y08596`` warehouse,
    ``Y08056`` on hand) rows of the warehouse with positive stock and a known
    product are kept. Available stock subtracts what lies in active locations
    whose name marks quarantine, summed per product and warehouse; it may be
    negative. ``location_stock`` has ``codigo_sxu``, ``almacen_sxu``,
    ``ubicacion_sxu`` and ``stock_sxu``; ``locations`` has
    ``idubicacionalmacen``, ``nombre_ua`` and ``idestado_ua``.
    """
    quarantine_locations = (
        locations.where((F.col("idestado_ua") == 1) & contains_ignoring_case("nombre_ua", quarantine_mark))
        .select(F.col("idubicacionalmacen").alias("location_id")).distinct())
    held = (location_stock.join(quarantine_locations,
                                location_stock["ubicacion_sxu"] == quarantine_locations["location_id"],
                                "left_semi")
            .groupBy(code_key("codigo_sxu").alias("q_product"), code_key("almacen_sxu").alias("q_warehouse"))
            .agg(F.sum("stock_sxu").alias("quarantined")))
    prod = products.select(code_key("Y04001").alias("product_key"), "SEQMA04")
    on_hand = (stock.where(code_equals("Y08596", warehouse) & (F.col("Y08056") > 0))
               .join(prod, code_key("Y08001") == prod["product_key"]))
    joined = on_hand.join(held, (code_key(on_hand["Y08001"]) == held["q_product"])
                          & (code_key(on_hand["Y08596"]) == held["q_warehouse"]), "left")
    return joined.select(
        F.col("MA08PK").alias("IdFactStockProducto"),
        F.col("SEQMA04").alias("IdDimProducto"),
        F.col("Y08056").cast("decimal(18,2)").alias("StockGeneral"),
        (F.col("Y08056") - F.coalesce(F.col("quarantined"), F.lit(0))).cast("decimal(18,2)")
        .alias("StockDisponible"))
