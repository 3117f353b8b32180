"""The purchasing fact and the pieces it is composed from.

The fact follows each parts requisition line of the previous and current
calendar year through its current approval step, its purchase-order lines,
the exchange rate of its quotation day and its first warehouse receipt.
Its grain is requisition line x purchase-order line, so an id repeats when a
line has several order lines, or when a lookup matches several rows.

Every building block below is a query of its own and is reused by the fact,
so the fact is one lazy plan. Before the fact, the received quantity of
over-received order lines is recomputed from stock movements
(``repair_received_quantity``); that repair returns corrected rows and never
writes to the source.

Plan notes: aggregates over approval steps and movements are taken before
they are joined (partial aggregation runs map-side, so hot keys stay cheap).
No join is hinted: the planner broadcasts a side only when its size estimate,
an upper bound taken from file sizes, is under the broadcast threshold, and
adaptive execution re-checks with measured shuffle sizes; anything larger is
a sort-merge join, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.codes import blank_to_null_code, code_equals, code_key, int_code
from starloom.functions.dates import as_date, in_rolling_years, since
from starloom.functions.text import clean_string_columns, clean_text
from starloom.operators.aggregates import conditional_sums, milestones, zero_if_null
from starloom.operators.changes import update_from_lookup
from starloom.operators.joins import code_class

# Business constants of the purchasing process.
SYSTEM_USER = 6106            # approvals by this account are automatic, not an inbox
INBOX_ENTRY_LEVEL = 3         # approval level at which a line enters the buyer's inbox
INBOX_EXIT_MIN_LEVEL = 8      # levels from which an approval takes a line out of it
APPROVED_STATUS = 23
INBOX_FLOWS = (4, 18, 20)     # purchase flows that go through the inbox
RECEIPT_REASON = 1            # inbound note reason: purchase receipt
RETURN_REASON = 9             # return (outbound) or replacement (inbound)
GOODS_ORDER_KIND = "P"
REPAIR_SINCE = dt.date(2024, 1, 1)
CURRENCY_CLASS = "0002"
LOCAL_CURRENCY, DOLLAR = 1, 2  # currency numbers; the daily rate is that of the dollar

QTY = "decimal(18,2)"
AMT = "decimal(18,4)"


# --------------------------------------------------------------------------
# Requests, approval steps, rates and receipts
# --------------------------------------------------------------------------

def scoped_requests(requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Parts requests dated in the previous or current calendar year of ``as_of``."""
    return requests.where(in_rolling_years("FCHEDIT", as_of)
                          & code_equals("SERVREPUESTO", "R"))


def purchase_request_scope(requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Request id, request date and cleaned request number of the scoped requests."""
    return scoped_requests(requests, as_of).select(
        "SEQPEDCAB",
        F.to_date("FCHEDIT").alias("FechaRequerimiento"),
        clean_text("NROREQUISION").alias("NROREQUISION"))


def purchase_inbox_dates(steps: DataFrame, system_user: int = SYSTEM_USER) -> DataFrame:
    """Per requisition line, the day it entered and the day it left the inbox.

    Entry is the earliest step at the entry level, exit the latest approved
    step at or above the exit level; steps without a user or by the system
    account do not count. Lines with neither date are absent.
    """
    counted = steps.where(F.col("usuario").isNotNull() & (F.col("usuario") != system_user))
    dates = milestones(
        counted, ["SEQAPRODET"],
        firsts={"entry": (F.col("Nivel") == INBOX_ENTRY_LEVEL, F.col("fechaModi"))},
        lasts={"exit": ((F.col("Nivel") >= INBOX_EXIT_MIN_LEVEL) & (F.col("Estado") == APPROVED_STATUS),
                        F.col("fechaModi"))})
    return (dates.where(F.col("entry").isNotNull() | F.col("exit").isNotNull())
            .select("SEQAPRODET",
                    F.to_date("entry").alias("FechaIngresoBandeja"),
                    F.to_date("exit").alias("FechaSalidaBandeja")))


def purchase_current_step_lines(lines: DataFrame, steps: DataFrame) -> DataFrame:
    """Requisition lines joined to the approval step they point at."""
    step = steps.select("SEQAPRODET", "codnivel", "usuario", "Estado")
    return (lines.select("SEQAPRODET", "codnivel")
            .join(step, ["SEQAPRODET", "codnivel"])
            .select("SEQAPRODET", "codnivel",
                    F.coalesce(F.col("usuario"), F.lit(0)).cast("long").alias("IdDimPersonalBandeja"),
                    "Estado"))


def purchase_day_rate(headers: DataFrame, rates: DataFrame) -> DataFrame:
    """Exchange rates of each requisition header's quotation day (else edit day).

    Same calendar day only: a day without a rate gives one NULL row, a day
    with two rate rows gives two rows.
    """
    day_rates = rates.select(F.to_date("Y50006").alias("rate_day"), F.col("Y50C66").alias("TipoCambio"))
    day = F.to_date(F.coalesce(headers["FCHCOTIZA"], headers["FCHEDIT"]))
    return (headers.join(day_rates, day == day_rates["rate_day"], "left")
            .select("SEQAPROCAB", F.col("TipoCambio").cast(AMT).alias("TipoCambio")))


def _notes(notes: DataFrame) -> DataFrame:
    return notes.select("IdCabGuia", code_key("Y10004").alias("direction"),
                        F.col("Y10075").alias("reason"))


def purchase_first_receipt(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Day of the first purchase receipt per link key (requisition line, else order line)."""
    receipts = _notes(notes).where((F.col("direction") == "I") & (F.col("reason") == RECEIPT_REASON))
    key = F.coalesce(F.col("seqaprodet_de10"), F.col("SEQLIQ"))
    return (movement_lines.join(receipts.select("IdCabGuia"), "IdCabGuia")
            .where(key.isNotNull())
            .groupBy(key.alias("receipt_key"))
            .agg(F.to_date(F.min("FCHMOV")).alias("FechaIngresoAlmacen")))


# --------------------------------------------------------------------------
# Order-line quantities and their repair
# --------------------------------------------------------------------------

def movement_credits(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Quantities received, returned and replaced, per purchase-order line id.

    received: lines of inbound purchase-receipt notes, by their order line.
    returned: lines of outbound return notes, by their order line.
    replaced: lines of inbound replacement notes, credited to the order line
    of the movement line they replace (one hop; that line's note is not
    checked). Lines without a note count nowhere. One aggregation covers all
    three, after a union of the two sources of credits.
    """
    direct = movement_lines.join(_notes(notes), "IdCabGuia").select(
        F.col("SEQLIQ").alias("po_line"),
        F.when((F.col("direction") == "I") & (F.col("reason") == RECEIPT_REASON), F.lit("received"))
         .when((F.col("direction") == "S") & (F.col("reason") == RETURN_REASON), F.lit("returned"))
         .alias("kind"),
        F.col("Y10079").alias("qty"))
    replacing_notes = _notes(notes).where((F.col("direction") == "I") & (F.col("reason") == RETURN_REASON))
    replacing = movement_lines.where(F.col("IdDetGuiaExt").isNotNull())
    replaced_lines = movement_lines.where(F.col("SEQLIQ").isNotNull()).select(F.col("IdDetGuia").alias("replaced_line"), F.col("SEQLIQ").alias("replaced_seqliq"))
    via_replacement = (replacing.join(replaced_lines, replacing["IdDetGuiaExt"] == replaced_lines["replaced_line"])
                       .join(replacing_notes.select("IdCabGuia"), "IdCabGuia")
                       .select(F.col("replaced_seqliq").alias("po_line"), F.lit("replaced").alias("kind"),
                               F.col("Y10079").alias("qty")))
    credits = direct.where(F.col("kind").isNotNull()).unionByName(via_replacement)
    return conditional_sums(credits.where(F.col("po_line").isNotNull()), ["po_line"],
                            {k: (F.col("kind") == k, F.col("qty")) for k in ("received", "returned", "replaced")})


def po_line_movement_sums(po_lines: DataFrame, movement_lines: DataFrame,
                          notes: DataFrame) -> DataFrame:
    """Received, returned and replaced quantity of every order line (0 when none)."""
    credits = movement_credits(movement_lines, notes)
    joined = po_lines.select("Y20005").join(credits, po_lines["Y20005"] == credits["po_line"], "left")
    return joined.select("Y20005", *[zero_if_null(k).cast(QTY).alias(k)
                                     for k in ("received", "returned", "replaced")])


def _order_issue_date(po_headers: DataFrame) -> Column:
    return F.coalesce(po_headers["fecha_emi_oc"], po_headers["Y20006"])


def over_received_po_lines(po_lines: DataFrame, po_headers: DataFrame,
                           first_day: dt.date | str = REPAIR_SINCE) -> DataFrame:
    """Order lines recorded as receiving more than ordered, on goods orders issued
    on or after ``first_day``."""
    orders = (po_headers.where(code_equals("Y20004", GOODS_ORDER_KIND)
                               & since(_order_issue_date(po_headers), first_day))
              .select(F.col("Y20005").alias("order_id")).distinct())
    over = po_lines.where(F.col("RECIBIDO") > F.col("Y20084"))
    return (over.join(orders, over["id_oc"] == orders["order_id"], "left_semi")
            .select("Y20005", "id_oc", "Y20084", "RECIBIDO",
                    (F.col("RECIBIDO") - F.col("Y20084")).cast(QTY).alias("excess")))


def repaired_po_lines(po_lines: DataFrame, po_headers: DataFrame, movement_lines: DataFrame,
                      notes: DataFrame, first_day: dt.date | str = REPAIR_SINCE) -> DataFrame:
    """Order lines with the received quantity of over-received lines recomputed.

    Eligible lines (see ``over_received_po_lines``) get
    ``|received - (returned - replaced)|`` with missing sums as 0, uncapped;
    every other line keeps its stored value, NULL included. Running the
    repair on its own output changes nothing.
    """
    eligible = over_received_po_lines(po_lines, po_headers, first_day).select(
        F.col("Y20005").alias("eligible_line")).distinct()
    credits = movement_credits(movement_lines, notes)
    lookup = eligible.join(credits, eligible["eligible_line"] == credits["po_line"], "left")
    fixed = F.abs(zero_if_null("received") - (zero_if_null("returned") - zero_if_null("replaced")))
    return update_from_lookup(po_lines, lookup, po_lines["Y20005"] == lookup["eligible_line"], "RECIBIDO",
                              F.col("eligible_line").isNotNull(), fixed)


def repair_received_quantity(po_lines: DataFrame, po_headers: DataFrame, movement_lines: DataFrame,
                             notes: DataFrame, first_day: dt.date | str = REPAIR_SINCE) -> DataFrame:
    """Order line id and its (possibly recomputed) received quantity."""
    return repaired_po_lines(po_lines, po_headers, movement_lines, notes, first_day).select(
        "Y20005", "RECIBIDO")


def received_quantity_changes(po_lines: DataFrame, po_headers: DataFrame, movement_lines: DataFrame,
                              notes: DataFrame) -> DataFrame:
    """Order-line id and repaired received quantity, only where the repair changes it."""
    repaired = repair_received_quantity(po_lines, po_headers, movement_lines, notes).toDF("repaired_line", "repaired")
    both = po_lines.select("Y20005", "RECIBIDO").join(repaired, F.col("Y20005") == F.col("repaired_line"))
    return both.where(~F.col("RECIBIDO").eqNullSafe(F.col("repaired"))).select("Y20005", F.col("repaired").alias("RECIBIDO"))


def replacement_links(movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    """Each inbound replacement line with the line it replaces and that line's order line."""
    replacing_notes = _notes(notes).where((F.col("direction") == "I") & (F.col("reason") == RETURN_REASON))
    replacing = movement_lines.join(replacing_notes.select("IdCabGuia"), "IdCabGuia")
    replaced = movement_lines.select(F.col("IdDetGuia").alias("replaced_line"),
                                     F.col("SEQLIQ").alias("replaced_seqliq"))
    return (replacing.join(replaced, replacing["IdDetGuiaExt"] == replaced["replaced_line"])
            .select("IdDetGuia", "replaced_line", "replaced_seqliq", "Y10079"))


def requisition_lines_without_po(lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Requisition lines that no purchase-order line serves yet."""
    served = po_lines.select(F.col("SEQAPRODET").alias("served_line"))
    return (lines.join(served, lines["SEQAPRODET"] == served["served_line"], "left_anti")
            .select("SEQAPRODET", "SEQAPROCAB", "CANTPED"))


# --------------------------------------------------------------------------
# Requisition line x order line pairs
# --------------------------------------------------------------------------

_LINE_COLS = ["SEQAPRODET", "SEQAPROCAB", "codnivel", "SEQPRODUCTO", "SEQPROVEEDOR", "MONEDA",
              "FCHENTREGA", "CANTPED", "IMPPCOMPRA", "afectoigv", "idusuario_ctz_crd",
              "id_estado_aten_alm_crd", "id_tipo_proyecto_ctz"]


def line_order_pairs(lines: DataFrame, po_lines: DataFrame, po_headers: DataFrame) -> DataFrame:
    """Each requisition line with each order line serving it, or once without.

    Order-line columns carry the prefix ``pol_`` and order-header columns the
    prefix ``po_``; the header is the one of the line's requisition whose id is
    the order line's order.
    """
    line = lines.select(*_LINE_COLS)
    pol = po_lines.select([F.col(c).alias("pol_" + c) for c in po_lines.columns])
    po = po_headers.select([F.col(c).alias("po_" + c) for c in po_headers.columns])
    pairs = line.join(pol, F.col("SEQAPRODET") == F.col("pol_SEQAPRODET"), "left")
    return pairs.join(po, (pairs["SEQAPROCAB"] == po["po_SEQAPROCAB"])
                      & (pairs["pol_id_oc"] == po["po_Y20005"]), "left")


def _with_header(pairs: DataFrame, headers: DataFrame) -> DataFrame:
    hdr = headers.select([F.col(c).alias("hdr_" + c) for c in headers.columns])
    return pairs.join(hdr, pairs["SEQAPROCAB"] == hdr["hdr_SEQAPROCAB"])


def _line_value_columns() -> list[Column]:
    tax_flag = F.coalesce(F.col("pol_afectoigv"), F.col("afectoigv"), F.lit(1))
    return [
        F.coalesce(F.col("pol_Y20084"), F.col("CANTPED")).cast(QTY).alias("CantPedida"),
        F.coalesce(F.col("pol_RECIBIDO"), F.lit(0)).cast(QTY).alias("CantAtendida"),
        F.coalesce(F.col("pol_CantDevolucion"), F.lit(0)).cast(QTY).alias("CantDevolucion"),
        F.coalesce(F.col("pol_Y20082"), F.col("IMPPCOMPRA"), F.lit(0)).cast(AMT).alias("PrecioCompra"),
        F.when(tax_flag == 0, F.coalesce(F.col("pol_tipo_igv_d20"), F.lit(0)))
         .otherwise(F.lit(0)).cast(QTY).alias("Igv"),
    ]


def purchase_line_values(lines: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Quantities, price and tax of each requisition line x order line pair."""
    line = lines.select(*_LINE_COLS)
    pol = po_lines.select([F.col(c).alias("pol_" + c) for c in po_lines.columns])
    pairs = line.join(pol, F.col("SEQAPRODET") == F.col("pol_SEQAPRODET"), "left")
    return pairs.select(F.col("SEQAPRODET").alias("IdFactCompras"),
                        F.col("pol_Y20005").alias("po_line"), *_line_value_columns())


def _with_supplier(pairs: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Attach the supplier id by the order's tax id, else the line's."""
    supp = suppliers.select(code_key("Y02011").alias("supplier_key"), F.col("cod_prov").alias("IdDimProveedor"))
    supplier_code = code_key(F.coalesce(F.col("po_Y20011"), F.col("SEQPROVEEDOR")))
    return pairs.join(supp, supplier_code == supp["supplier_key"], "left")


def _currency_number() -> Column:
    """The order's currency code, else the requisition line's, as a number."""
    return F.coalesce(blank_to_null_code(F.col("po_Y20055")), F.col("MONEDA").cast("string"), F.lit("0")).try_cast("int")


def _key_lookups(pairs: DataFrame, products: DataFrame, suppliers: DataFrame,
                 codes: DataFrame) -> DataFrame:
    """Attach product, supplier and currency ids through their fallback codes.

    Each lookup is optional and an unmatched first choice does not fall back.
    """
    prod = products.select(code_key("Y04001").alias("product_key"), F.col("SEQMA04").alias("IdDimProducto"))
    curr = (code_class(codes, CURRENCY_CLASS)
            .select(int_code("codigo").alias("currency_code"), F.col("SEQMA00").alias("IdDimMoneda"))
            .where(F.col("currency_code").isNotNull()))
    product_code = code_key(F.coalesce(F.col("pol_Y20001"), F.col("SEQPRODUCTO")))
    return (_with_supplier(pairs.join(prod, product_code == prod["product_key"], "left"), suppliers)
            .join(curr, _currency_number() == curr["currency_code"], "left"))


def purchase_dimension_keys(lines: DataFrame, po_lines: DataFrame, po_headers: DataFrame,
                            products: DataFrame, suppliers: DataFrame, codes: DataFrame) -> DataFrame:
    """Product, supplier and currency ids of each line x order line pair."""
    pairs = line_order_pairs(lines, po_lines, po_headers)
    return _key_lookups(pairs, products, suppliers, codes).select(
        "SEQAPRODET", F.col("pol_Y20005").alias("po_line"),
        "IdDimProducto", "IdDimProveedor", "IdDimMoneda")


def _order_attribute_columns() -> list[Column]:
    return [
        F.coalesce(F.col("po_PROCESOO"), F.col("hdr_PROCESOR")).cast("int").alias("IdDimFlujoCompra"),
        F.coalesce(F.col("po_FORMAPAGO"), F.col("hdr_FORMAPAGO"), F.lit(0)).cast("long").alias("IdDimFormaPago"),
        F.col("po_EstadoDoc").cast("int").alias("IdDimEstadoOC"),
        F.col("po_CORRESMG").alias("NroOrdenCompra"),
        F.to_date(F.coalesce(F.col("po_fecha_emi_oc"), F.col("po_Y20006"))).alias("FechaOrdenCompra"),
    ]


def purchase_order_attributes(lines: DataFrame, headers: DataFrame, po_lines: DataFrame,
                              po_headers: DataFrame) -> DataFrame:
    """Flow, payment method, order status, number and date of each pair."""
    pairs = _with_header(line_order_pairs(lines, po_lines, po_headers), headers)
    return clean_string_columns(pairs.select(
        "SEQAPRODET", F.col("pol_Y20005").alias("po_line"), *_order_attribute_columns()))


def latest_rates(days: DataFrame, rates: DataFrame) -> DataFrame:
    """``day`` and the latest rate known by its end, for each of the days (one column); days before all rates have none.

    Rates and days are laid in one order and the latest rate is carried on; both number a few thousand at most.
    """
    latest = rates.groupBy(F.to_date("Y50006").alias("day")).agg(F.max(F.struct("Y50006", "Y50C66"))["Y50C66"].alias("rate"))
    both = latest.unionByName(days.toDF("day").where("day is not null"), allowMissingColumns=True) \
        .groupBy("day").agg(F.max("rate").alias("rate"))
    return both.select("day", F.last("rate", ignorenulls=True).over(Window.orderBy("day")).alias("rate"))


def purchase_spend_local(lines: DataFrame, headers: DataFrame, po_lines: DataFrame, po_headers: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """Ordered amounts per month and supplier in local currency.

    Dollars are converted at the latest rate of the quotation day or before. Amounts in other currencies, or from before the
    first rate, are counted but not added.
    """
    pairs = _with_header(line_order_pairs(lines, po_lines, po_headers), headers).select(
        F.to_date(F.coalesce("po_fecha_emi_oc", "po_Y20006")).alias("ordered"), *_line_value_columns(),
        code_key(F.coalesce("po_Y20011", "SEQPROVEEDOR")).alias("supplier"), _currency_number().alias("currency"),
        F.to_date(F.coalesce("hdr_FCHCOTIZA", "hdr_FCHEDIT")).alias("day")).where("ordered is not null")
    days = headers.select(F.to_date(F.coalesce("FCHCOTIZA", "FCHEDIT")).alias("day")).distinct()
    priced = pairs.join(latest_rates(days, rates), "day", "left")
    amount = F.round(F.col("CantPedida") * F.col("PrecioCompra"), 2)
    local = F.when(F.col("currency") == LOCAL_CURRENCY, amount) \
        .when(F.col("currency") == DOLLAR, F.round(amount.cast("decimal(28,2)") * F.col("rate"), 2))
    unconverted = ~F.coalesce((F.col("currency") == LOCAL_CURRENCY) | (F.col("currency") == DOLLAR) & F.col("rate").isNotNull(), F.lit(False))
    return priced.groupBy(F.trunc("ordered", "month").alias("month"), "supplier").agg(
        F.count("*").alias("order_lines"), F.count_if(unconverted).alias("unconverted_lines"),
        F.coalesce(F.sum(local), F.lit(0)).cast("decimal(38,2)").alias("amount_local"))


def _inbox_window_columns() -> list[Column]:
    shown = F.coalesce(F.col("po_PROCESOO"), F.col("hdr_PROCESOR")).isin(*INBOX_FLOWS)
    return [F.when(shown, F.col("FechaIngresoBandeja")).alias("FechaIngresoBandeja"),
            F.when(shown, F.col("FechaSalidaBandeja")).alias("FechaSalidaBandeja")]


def purchase_inbox_window(lines: DataFrame, headers: DataFrame, po_lines: DataFrame,
                          po_headers: DataFrame, steps: DataFrame) -> DataFrame:
    """Inbox dates of each pair, shown only for flows that go through the inbox."""
    pairs = _with_header(line_order_pairs(lines, po_lines, po_headers), headers)
    inbox = purchase_inbox_dates(steps)
    joined = pairs.join(inbox, "SEQAPRODET", "left")
    return joined.select("SEQAPRODET", F.col("pol_Y20005").alias("po_line"), *_inbox_window_columns())


# --------------------------------------------------------------------------
# The fact
# --------------------------------------------------------------------------

FACT_PURCHASES_SCHEMA = (
    "IdFactCompras bigint, FechaRequerimiento date, FechaOrdenCompra date, FechaEntregaItem date, "
    "FechaIngresoAlmacen date, FechaIngresoBandeja date, FechaSalidaBandeja date, "
    "IdDimFlujoCompra int, IdDimMoneda bigint, IdDimProducto bigint, IdDimProveedor bigint, "
    "IdDimSite string, IdDimPersonalGenera bigint, IdDimPersonalComprador bigint, "
    "IdDimPersonalBandeja bigint, IdDimEstadoItem int, IdDimEstadoOC int, IdDimEstadoAlmacen int, "
    "IdDimFormaPago bigint, IdDimTipoProyecto int, IdDimTipoRequerimiento int, "
    "NroRequisicion string, NroOrdenCompra string, CantPedida decimal(18,2), "
    "CantAtendida decimal(18,2), CantDevolucion decimal(18,2), PrecioCompra decimal(18,4), "
    "TipoCambio decimal(18,4), Igv decimal(18,2)")


def _scoped_pairs(requests: DataFrame, headers: DataFrame, lines: DataFrame, steps: DataFrame,
                  po_headers: DataFrame, po_lines: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Requisition lines in scope at their current step, each with its order lines or once without."""
    req = scoped_requests(requests, as_of).select(
        "SEQPEDCAB", F.col("FCHEDIT").alias("req_FCHEDIT"), "SITEIDORIG", "IDUSER", "NROREQUISION")
    hdr = headers.select([F.col(c).alias("hdr_" + c) for c in headers.columns])
    step = steps.select("SEQAPRODET", "codnivel", F.col("usuario").alias("step_usuario"),
                        F.col("Estado").alias("step_Estado"))
    # Filtered inner joins first: scoped requests -> headers -> lines -> current step.
    scoped = (req.join(hdr, req["SEQPEDCAB"] == hdr["hdr_SEQPEDCAB"])
              .join(lines.select(*_LINE_COLS), F.col("hdr_SEQAPROCAB") == F.col("SEQAPROCAB"))
              .join(step, ["SEQAPRODET", "codnivel"]))
    pol = po_lines.select([F.col(c).alias("pol_" + c) for c in po_lines.columns])
    po = po_headers.select([F.col(c).alias("po_" + c) for c in po_headers.columns])
    return (scoped.join(pol, F.col("SEQAPRODET") == F.col("pol_SEQAPRODET"), "left")
            .join(po, (F.col("hdr_SEQAPROCAB") == po["po_SEQAPROCAB"])
                  & (F.col("pol_id_oc") == po["po_Y20005"]), "left"))


def _with_first_receipt(pairs: DataFrame, movement_lines: DataFrame, notes: DataFrame) -> DataFrame:
    receipts = purchase_first_receipt(movement_lines, notes)
    return pairs.join(receipts, F.coalesce(F.col("pol_Y20005"), F.col("SEQAPRODET")) == receipts["receipt_key"], "left")


def _request_and_delivery_columns() -> list[Column]:
    return [F.to_date("req_FCHEDIT").alias("FechaRequerimiento"),
            F.to_date(F.coalesce(F.col("pol_FCHENTREGA"), F.col("FCHENTREGA"))).alias("FechaEntregaItem"),
            F.col("FechaIngresoAlmacen")]


def fact_purchases(requests: DataFrame, headers: DataFrame, lines: DataFrame, steps: DataFrame,
                   po_headers: DataFrame, po_lines: DataFrame, notes: DataFrame,
                   movement_lines: DataFrame, rates: DataFrame, products: DataFrame,
                   suppliers: DataFrame, codes: DataFrame, as_of: dt.date | str) -> DataFrame:
    """The purchasing fact as of ``as_of`` (see the module docstring).

    Order lines enter with their received quantity already repaired.
    """
    repaired = repaired_po_lines(po_lines, po_headers, movement_lines, notes)
    with_orders = _scoped_pairs(requests, headers, lines, steps, po_headers, repaired, as_date(as_of))
    inbox = purchase_inbox_dates(steps)
    day_rates = rates.select(F.to_date("Y50006").alias("rate_day"), F.col("Y50C66").alias("rate"))
    quote_day = F.to_date(F.coalesce(F.col("hdr_FCHCOTIZA"), F.col("hdr_FCHEDIT")))

    full = _with_first_receipt(_key_lookups(with_orders, products, suppliers, codes)
                               .join(inbox, "SEQAPRODET", "left")
                               .join(day_rates, quote_day == day_rates["rate_day"], "left"), movement_lines, notes)

    out = full.select(
        F.col("SEQAPRODET").alias("IdFactCompras"),
        *_request_and_delivery_columns(),
        *_inbox_window_columns(),
        *_order_attribute_columns(),
        *_line_value_columns(),
        F.col("IdDimMoneda"),
        F.col("IdDimProducto"),
        F.col("IdDimProveedor"),
        F.col("SITEIDORIG").alias("IdDimSite"),
        F.coalesce(F.col("IDUSER"), F.col("hdr_idusu_genreq_cmc")).cast("long").alias("IdDimPersonalGenera"),
        F.coalesce(F.col("idusuario_ctz_crd"), F.lit(0)).cast("long").alias("IdDimPersonalComprador"),
        F.coalesce(F.col("step_usuario"), F.lit(0)).cast("long").alias("IdDimPersonalBandeja"),
        F.coalesce(F.col("pol_Estado"), F.col("step_Estado")).cast("int").alias("IdDimEstadoItem"),
        F.col("id_estado_aten_alm_crd").cast("int").alias("IdDimEstadoAlmacen"),
        F.coalesce(F.col("id_tipo_proyecto_ctz"), F.lit(0)).cast("int").alias("IdDimTipoProyecto"),
        F.coalesce(F.col("hdr_id_origen_rq_ma00"), F.lit(0)).cast("int").alias("IdDimTipoRequerimiento"),
        F.col("NROREQUISION").alias("NroRequisicion"),
        F.col("rate").cast(AMT).alias("TipoCambio"),
    ).select(*StructType.fromDDL(FACT_PURCHASES_SCHEMA).names)
    return clean_string_columns(out)


def supplier_lead_times(requests: DataFrame, headers: DataFrame, lines: DataFrame, steps: DataFrame,
                        po_headers: DataFrame, po_lines: DataFrame, notes: DataFrame,
                        movement_lines: DataFrame, suppliers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """How fast and how punctually each supplier delivers the purchasing fact's lines.

    Counts the pairs of requisition and order line behind the fact, so exchange rates and
    other lookups repeat none. Pairs without a known supplier form one row with a NULL id. A mean
    covers the pairs that have both of its dates.
    """
    pairs = _with_supplier(_scoped_pairs(requests, headers, lines, steps, po_headers, po_lines, as_of), suppliers)
    dated = _with_first_receipt(pairs, movement_lines, notes).select(
        "IdDimProveedor", *_request_and_delivery_columns(), *_order_attribute_columns())
    return dated.groupBy("IdDimProveedor").agg(
        F.count("*").alias("lines"),
        F.count("FechaOrdenCompra").alias("ordered_lines"),
        F.count("FechaIngresoAlmacen").alias("received_lines"),
        F.count_if(F.col("FechaIngresoAlmacen") > F.col("FechaEntregaItem")).alias("late_lines"),
        F.avg(F.datediff("FechaOrdenCompra", "FechaRequerimiento")).alias("days_to_order"),
        F.avg(F.datediff("FechaIngresoAlmacen", "FechaOrdenCompra")).alias("days_to_receipt"))
