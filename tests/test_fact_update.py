"""Updating the stored purchasing fact from changed order lines and movements, on hand-made rows."""

from __future__ import annotations

from decimal import Decimal as D

from starloom.plans import fact_update, purchasing
from tests.test_plans import T, _purchase_inputs, empty, table

SOURCES = ["almpedidocab", "comaproreqcab", "comaproreqdet", "niveles", "ca20", "de20", "ca10", "de10", "ma50", "ma04", "ma02", "ma00"]


def counted(df):
    """The same rows, and a counter of how many were computed."""
    context = df.sparkSession.sparkContext
    seen = context.accumulator(0)

    def count(row):
        seen.add(1)
        return tuple(row)

    return df.sparkSession.createDataFrame(context.parallelize(df.collect(), 1).map(count), df.schema), seen


def test_changes_are_computed_once(spark, scratch):
    before = dict(zip(SOURCES, _purchase_inputs(spark).values(), strict=True))
    order = table(spark, "de20", {"Y20005": 500, "id_oc": 50, "SEQAPRODET": 100, "Y20084": D("4"), "RECIBIDO": D("1")})
    receipt = table(spark, "de10", {"IdDetGuia": 1, "IdCabGuia": 9, "SEQLIQ": 500, "FCHMOV": T(2025, 4, 1), "Y10079": D("1")})
    now = before | {"de20": order, "de10": receipt, "ca10": table(spark, "ca10", {"IdCabGuia": 9, "Y10004": "I", "Y10075": 1})}
    fact = fact_update.fact_table(spark, scratch)
    fact.write(purchasing.fact_purchases(*before.values(), "2025-06-01"))
    (orders, order_rows), (receipts, receipt_rows) = counted(order), counted(receipt)
    refreshed = fact_update.update_purchases(fact, now, orders, receipts, "2025-06-01")
    assert [r.refreshed for r in refreshed.collect()] == [100]
    (row,) = fact.read(purchasing.FACT_PURCHASES_SCHEMA).collect()
    assert (row.CantPedida, row.CantAtendida, str(row.FechaIngresoAlmacen)) == (D("4"), D("1"), "2025-04-01")
    assert (order_rows.value, receipt_rows.value) == (1, 1)


def test_touched_lines_with_missing_and_repeated_ids(spark):
    """A movement touches what it names and the order line of the movement that it replaces, as that is now or was before."""
    orders = table(spark, "de20", {"Y20005": 500, "SEQAPRODET": 100}, {"Y20005": 501, "SEQAPRODET": 101}, {"Y20005": 502, "SEQAPRODET": 102},
                   {"Y20005": 503, "SEQAPRODET": None})
    movements = table(spark, "de10", {"IdDetGuia": 1, "SEQLIQ": 500}, {"IdDetGuia": 1, "SEQLIQ": 501}, {"IdDetGuia": 2, "SEQLIQ": 502},
                      {"IdDetGuia": None, "SEQLIQ": 502}, {"IdDetGuia": 4})
    changed = table(spark, "de10", {"IdDetGuia": 7, "IdDetGuiaExt": 1}, {"IdDetGuia": 7, "IdDetGuiaExt": 1, "seqaprodet_de10": 110},
                    {"IdDetGuia": 8, "IdDetGuiaExt": 9}, {"IdDetGuia": 9, "SEQLIQ": 503}, {"IdDetGuia": None, "IdDetGuiaExt": 4})
    touched = lambda *changes: sorted((r.touched for r in fact_update.touched_lines(orders, movements, *changes).collect()), key=str)
    assert touched(empty(spark, "de20"), changed) == [100, 101, 110, 500, 501, 503, None]
    assert touched(orders.where("Y20005 = 502"), empty(spark, "de10")) == [102]
    assert touched(empty(spark, "de20"), empty(spark, "de10")) == []
