"""Hand-made rows for stock analysis, approval states, spending and the order lines' repair."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starloom.plans import approvals, audits, inventory, jobs, purchasing, stock
from starloom.sources.erp import ErpExtract, erp_schema
from starloom.sources.warehouse import TableStore
from starloom.streaming import overdue
from tests.test_plans import T, _purchase_inputs, empty, table


def _day(number):
    return dt.date(2026, 1, number)


def moves(spark, *lines):
    """Movement lines and their notes from (line, product, day, signed quantity)."""
    rows = [{"IdDetGuia": i, "IdCabGuia": i, "Y10001": p, "FCHMOV": T(2026, 1, d), "Y10079": None if q is None else abs(D(q))}
            for i, p, d, q in lines]
    notes = [{"IdCabGuia": i, "Y10004": "I" if q is None or D(q) > 0 else "s "} for i, _, _, q in lines]
    return table(spark, "de10", *rows), table(spark, "ca10", *notes)


def test_stock_card_adds_up_in_order_of_time(spark):
    lines, notes = moves(spark, (3, "a ", 1, "5"), (1, "A", 2, "-7.5"), (2, "A", 2, None), (4, "b", 1, "1"), (5, None, 1, "9"))
    extra = table(spark, "de10", {"IdDetGuia": 6, "IdCabGuia": 99, "Y10001": "A", "FCHMOV": T(2026, 1, 3), "Y10079": D("4")})
    got = {r.IdDetGuia: (r.movement, r.balance) for r in inventory.stock_card_balance(lines.unionByName(extra), notes).collect()}
    assert got == {3: (D("5"), D("5")), 1: (D("-7.5"), D("-2.5")), 2: (D("0"), D("-2.5")), 6: (D("0"), D("-2.5")), 4: (D("1"), D("1"))}


@pytest.mark.parametrize("block", [10_000, 1])
def test_issues_consume_the_oldest_receipts(spark, monkeypatch, block):
    """Also where a product's layers are cut into many blocks."""
    monkeypatch.setattr(stock, "LAYER_LINES", block)
    lines, notes = moves(spark, (1, "A", 1, "10"), (2, "a ", 3, "5"), (3, "A", 2, "-4"), (4, "A", 5, "-8"), (5, "A", 9, "-1.01"),
                         (6, "B", 2, "-2"), (7, "B", 6, "0.5"), (8, "C", 1, "3"))
    got = {(r.issue_line, r.receipt_line): (r.product, r.quantity, r.age_days) for r in stock.stock_layers_fifo(lines, notes).collect()}
    assert got == {(3, 1): ("A", D("4"), 1), (4, 1): ("A", D("6"), 4), (4, 2): ("A", D("2"), 2), (5, 2): ("A", D("1.01"), 6),
                   (None, 2): ("A", D("1.99"), None), (6, 7): ("B", D("0.5"), -4), (6, None): ("B", D("1.5"), None),
                   (None, 8): ("C", D("3"), None)}


def test_layers_of_repeated_and_incomplete_lines(spark):
    """A pair of ids that shares units more than once is one layer. Copies of one line take up the same units."""
    lines, notes = moves(spark, (1, "A", 1, "6"), (2, "A", 2, "-1"), (3, "A", 3, "-1"), (4, "A", 4, None), (5, "A", 5, "0"), (6, None, 5, "1"),
                         (7, "B", 1, "-2"), (8, "C", 1, "2"), (9, "D", 2, "3"), (10, "D", 3, "-3"))
    later = lines.where("IdDetGuia = 2").withColumn("FCHMOV", F.lit(T(2026, 1, 2, 9)).cast("timestamp_ntz"))
    undated = lines.where("IdDetGuia = 10").withColumns({"IdDetGuia": F.lit(11).cast("long"), "FCHMOV": F.lit(None).cast("timestamp_ntz")})
    copied = lines.where("IdDetGuia in (3, 8)")
    got = sorted(map(tuple, stock.stock_layers_fifo(lines.unionByName(later).unionByName(undated).unionByName(copied), notes).collect()), key=str)
    assert got == [("A", 2, 1, D("3"), 1), ("A", 3, 1, D("1"), 2), ("A", None, 1, D("2"), None), ("B", 7, None, D("2"), None),
                   ("C", None, 8, D("2"), None), ("C", None, None, D("2"), None), ("D", 10, None, D("3"), None), ("D", 11, 9, D("3"), None)]


def test_layers_of_lines_without_ids_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(stock, "LAYER_LINES", 1)
    lines, notes = moves(spark, (1, "A", 1, "3"), (2, "A", 2, "-1"))
    got = stock.stock_layers_fifo(lines.withColumn("IdDetGuia", F.lit(None).cast("long")), notes).collect()
    assert sorted(map(tuple, got), key=str) == [("A", None, None, D("1"), 1), ("A", None, None, D("2"), None)]


@pytest.fixture()
def many_small_tasks(spark, monkeypatch):
    """Few lines count as many, no join is a broadcast, and no tasks are put together."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in conf}
    monkeypatch.setattr(inventory, "TASK_LINES", 10)
    monkeypatch.setattr(stock, "LAYER_LINES", 10)
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("job", [inventory.stock_card_balance, stock.stock_layers_fifo])
def test_lines_of_one_product_lie_in_many_tasks(spark, many_small_tasks, job):
    """Each task gets about as many lines, however many there are and whatever share of them one product has."""
    lines, notes = moves(spark, *[(i, "A", 1 + i % 28, "3" if i % 2 else "-2") for i in range(400)])
    tasks = [r["count"] for r in job(lines, notes).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) > 300 and len(tasks) > 16 and max(tasks) < 100


def test_products_with_few_lines_are_dealt_once(spark, many_small_tasks):
    """Their layers are still where the lines were sorted, each product in one task and the products in many."""
    lines, notes = moves(spark, *[(i, f"P{i % 50}", 1 + i % 28, "3" if i % 3 else "-4") for i in range(400)])
    layers = stock.stock_layers_fifo(lines, notes).withColumn("task", F.spark_partition_id())
    tasks = layers.groupBy("product").agg(F.collect_set("task").alias("tasks")).collect()
    assert len(tasks) == 50 and {len(r.tasks) for r in tasks} == {1} and len({r.tasks[0] for r in tasks}) > 16


def test_results_do_not_depend_on_the_number_of_tasks(spark, many_small_tasks, monkeypatch):
    lines, notes = moves(spark, *[(i, "AB"[i % 5 == 0], 1 + i * 7 % 28, f"{i % 9 - 4}.25") for i in range(300)])
    results = lambda: [sorted(map(str, job(lines, notes).collect()))
                       for job in (inventory.stock_card_balance, stock.stock_layers_fifo, stock.stockout_periods)]
    many = results()
    monkeypatch.setattr(inventory, "TASK_LINES", 1000)
    assert results() == many and all(many)


def test_periods_without_stock(spark):
    lines, notes = moves(spark, (1, "A", 2, "1"), (2, "A", 4, "-3"), (3, "A", 4, "2"), (4, "A", 6, "-2"), (5, "A", 9, "11"),
                         (6, "A", 9, "-8"), (7, "A", 20, "-1"), (8, "B", 1, "-1"), (9, "B", 1, "2"))
    got = sorted(map(tuple, stock.stockout_periods(lines, notes).collect()))
    assert got == [("A", _day(4), _day(8), D("-2")), ("A", _day(20), None, D("0"))]


def test_replacement_chains_and_circles(spark):
    pointers = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 77, 7: 6, 8: 8, 9: 10, 10: 9, 11: 10, 12: 99, **{n: n - 1 for n in range(101, 140)}, 100: None}
    lines = table(spark, "de10", *[{"IdDetGuia": i, "IdCabGuia": 2 if i == 3 else 1, "IdDetGuiaExt": to, "SEQLIQ": 10 * i, "Y10079": D(i)}
                                   for i, to in pointers.items()])
    notes = table(spark, "ca10", {"IdCabGuia": 1, "Y10004": "i", "Y10075": 9}, {"IdCabGuia": 2, "Y10004": "S", "Y10075": 9})
    got = {r[0]: tuple(r)[1:4] for r in stock.replacement_origins(lines, notes).collect()}
    none = (None, None, None)
    assert got == {2: (1, 10, 1), 4: (1, 10, 3), 5: (1, 10, 4), 7: (6, 60, 1), 8: none, 9: none, 10: none, 11: none,
                   **{n: (100, 1000, n - 100) for n in range(101, 140)}}


def test_classes_by_issues(spark, monkeypatch):
    monkeypatch.setattr(stock, "RANK_IDS", 2)  # products with as many issues lie in several blocks of ids
    issued = {1: 10, 2: 10, 3: 60, 4: 0, 5: 10, 6: 10}
    products = table(spark, "ma04", *[{"SEQMA04": i, "Y04001": f"p{i}"} for i in issued])
    lines, notes = moves(spark, *[(100 * i + n, f"P{i} ", 5, "-1") for i, count in issued.items() for n in range(count)], (9000, "p4", 5, "1"))
    old = lines.where("IdDetGuia = 100").withColumns({"FCHMOV": F.lit(T(2025, 6, 14, 23)).cast("timestamp_ntz"), "Y10001": F.lit("p4")})
    got = {r[0]: tuple(r)[2:] for r in stock.product_abc_class(products, lines.unionByName(old), notes, "2026-06-15").collect()}
    assert got == {3: (60, 0, "A"), 1: (10, 60, "A"), 2: (10, 70, "A"), 5: (10, 80, "B"), 6: (10, 90, "B"), 4: (0, 100, "C")}
    assert {r.abc_class for r in stock.product_abc_class(products, empty(spark, "de10"), notes, "2026-06-15").collect()} == {"C"}


def test_states_at_month_ends(spark):
    step = lambda line, number, level, status, at: {"SEQAPRODET": line, "codnivel": number, "Nivel": level, "Estado": status, "fechaModi": at}
    steps = table(spark, "niveles", step(1, 1, 3, None, T(2026, 1, 31, 23)), step(1, 2, 8, 23, T(2026, 3, 1)), step(1, 3, 9, 23, T(2026, 3, 1)),
                  step(2, 1, 3, None, T(2026, 2, 3)), step(2, 2, 5, 1, None), step(3, 1, 3, None, T(2026, 2, 28)), step(3, 2, 8, 23, T(2026, 2, 28, 1)))
    got = {tuple(r) for r in approvals.approval_state_by_month(steps).collect()}
    assert got == {(dt.date(2026, 1, 31), 3, None, 1, T(2026, 1, 31, 23)), (dt.date(2026, 2, 28), 3, None, 2, T(2026, 1, 31, 23)),
                   (dt.date(2026, 2, 28), 8, 23, 1, T(2026, 2, 28, 1)), (dt.date(2026, 3, 31), 3, None, 1, T(2026, 2, 3)),
                   (dt.date(2026, 3, 31), 8, 23, 1, T(2026, 2, 28, 1)), (dt.date(2026, 3, 31), 9, 23, 1, T(2026, 3, 1))}


def test_spending_at_the_latest_known_rate(spark):
    headers = table(spark, "comaproreqcab", {"SEQAPROCAB": 1, "FCHCOTIZA": T(2026, 1, 4, 8)}, {"SEQAPROCAB": 2, "FCHEDIT": T(2025, 1, 1)})
    lines = table(spark, "comaproreqdet", *[{"SEQAPRODET": i, "SEQAPROCAB": cab, "SEQPROVEEDOR": "x "} for i, cab in ((1, 1), (2, 1), (3, 2), (4, 1))])
    order_lines = table(spark, "de20", *[{"Y20005": 50 + i, "id_oc": oc, "SEQAPRODET": i, "Y20084": D("3"), "Y20082": D("1.115")}
                                         for i, oc in ((1, 7), (2, 8), (3, 9))])
    orders = table(spark, "ca20", {"Y20005": 7, "SEQAPROCAB": 1, "Y20055": "02", "Y20006": T(2026, 2, 9)},
                   {"Y20005": 8, "SEQAPROCAB": 1, "Y20055": "1", "Y20006": T(2026, 2, 1), "Y20011": "X"},
                   {"Y20005": 9, "SEQAPROCAB": 2, "Y20055": "2", "fecha_emi_oc": T(2026, 3, 1)})
    rates = table(spark, "ma50", {"Y50006": T(2026, 1, 2), "Y50C66": D("3")}, {"Y50006": T(2026, 1, 2, 9), "Y50C66": D("3.5")},
                  {"Y50006": T(2026, 1, 5), "Y50C66": D("9")})
    got = sorted(map(tuple, purchasing.purchase_spend_local(lines, headers, order_lines, orders, rates).collect()))
    # 3 x 1.115 is 3.345, rounded to 3.35; at 3.5 that is 11.725, rounded to 11.73
    assert got == [(dt.date(2026, 2, 1), "X", 2, 0, D("15.08")), (dt.date(2026, 3, 1), "X", 1, 1, D("0"))]


def test_write_back_changes_only_wrong_quantities(spark, scratch):
    """Line 1 received too much, line 2 is right already, and line 3 has no quantity."""
    order_lines = table(spark, "de20", *[{"Y20005": i, "id_oc": 7, "Y20001": " kept ", "Y20084": D("5"), "RECIBIDO": q}
                                         for i, q in ((1, D("9")), (2, D("5")), (3, None))])
    orders = table(spark, "ca20", {"Y20005": 7, "Y20004": "P", "Y20006": T(2025, 1, 1)})
    lines = table(spark, "de10", {"IdDetGuia": 1, "IdCabGuia": 1, "SEQLIQ": 1, "Y10079": D("4")})
    notes = table(spark, "ca10", {"IdCabGuia": 1, "Y10004": "I", "Y10075": 1})
    changes = lambda df: [tuple(r) for r in purchasing.received_quantity_changes(df, orders, lines, notes).collect()]
    assert changes(order_lines) == [(1, D("4"))]
    store = TableStore(spark, scratch)
    store.replace("t", order_lines)
    broken = lines.withColumn("Y10079", F.raise_error(F.lit("broken")).cast("decimal(18,2)"))
    with pytest.raises(Exception, match="broken"):
        jobs.write_back_received_quantities(store, "t", orders, broken, notes)
    now = lambda: store.read("t", erp_schema("de20"))
    assert {r.Y20005: r.RECIBIDO for r in now().collect()} == {1: D("9"), 2: D("5"), 3: None}
    for _ in range(2):  # again changes nothing
        jobs.write_back_received_quantities(store, "t", orders, lines, notes)
        assert {r.Y20005: r.RECIBIDO for r in now().collect()} == {1: D("4"), 2: D("5"), 3: None}
        assert {r.Y20001 for r in now().collect()} == {" kept "} and changes(now()) == []


def test_orphan_keys_with_a_repeated_dimension_key(spark):
    fact = spark.createDataFrame([(1, "001"), (1, "x "), (2, None), (None, "X")], "IdDimA long, IdDimSite string")
    dimensions = {"DimA": spark.createDataFrame([(1,), (1,), (2,)], "IdDimA long"), "DimSite": spark.createDataFrame([("001 ",)], "IdDimSite string")}
    got = audits.orphan_keys(fact, dimensions, {"IdDimA": "DimA", "IdDimSite": "DimSite"}).collect()
    assert {tuple(r) for r in got} == {("IdDimA", 0), ("IdDimSite", 2)}


def test_lead_times(spark):
    """Two order lines of one supplier, one received late, and a line without an order or supplier."""
    given = _purchase_inputs(
        spark, suppliers=table(spark, "ma02", {"cod_prov": 4, "Y02011": "20"}),
        po_headers=table(spark, "ca20", {"Y20005": 7, "SEQAPROCAB": 10, "Y20011": "20 ", "Y20006": T(2025, 3, 5)}),
        po_lines=table(spark, "de20", *[{"Y20005": i, "id_oc": 7, "SEQAPRODET": 100, "FCHENTREGA": T(2025, 3, 8)} for i in (1, 2)]),
        notes=table(spark, "ca10", {"IdCabGuia": 1, "Y10004": "I", "Y10075": 1}),
        movement_lines=table(spark, "de10", {"IdDetGuia": 1, "IdCabGuia": 1, "SEQLIQ": 1, "FCHMOV": T(2025, 3, 9)}))
    names = ["requests", "headers", "lines", "steps", "po_headers", "po_lines", "notes", "movement_lines", "suppliers"]
    got = purchasing.supplier_lead_times(*[given[n] for n in names], "2026-06-15").collect()
    assert [tuple(r) for r in got] == [(4, 2, 2, 1, 1, 4.0, 4.0)]
    given["po_lines"] = empty(spark, "de20")
    got = purchasing.supplier_lead_times(*[given[n] for n in names], "2026-06-15").collect()
    assert [tuple(r) for r in got] == [(None, 1, 0, 0, 0, None, None)]


def test_supplier_profiles_against_exact_figures(spark, data_root):
    """Counts of lines are exact; products and medians keep to their bounds."""
    erp = ErpExtract(spark, f"{data_root}/sf0.1")
    lines = erp.de20.join(erp.ca20.select(F.col("Y20005").alias("id_oc"), "Y20011", "fecha_emi_oc", "Y20006"), "id_oc").select(
        F.upper(F.rtrim("Y20011")).alias("supplier"), F.trunc(F.coalesce("fecha_emi_oc", "Y20006"), "month").alias("month"),
        F.upper(F.rtrim("Y20001")).alias("product"), "Y20084").collect()
    found = jobs.supplier_year_profile(spark, f"{data_root}/sf0.1").collect()
    assert {(r.supplier, r.month) for r in found} == {(r.supplier, r.month) for r in lines}
    by_supplier = {}
    for line in lines:
        by_supplier.setdefault(line.supplier, []).append(line)
    for row in found[::7]:
        first = dt.date(row.month.year - 1, row.month.month, 1)
        year = [r for r in by_supplier[row.supplier] if first < r.month <= row.month]
        products, quantities = len({r.product for r in year} - {None}), [r.Y20084 for r in year]
        assert row.order_lines == len(year) and abs(row.distinct_products - products) <= 0.05 * products
        assert row.median_quantity in quantities
        assert max(sum(q < row.median_quantity for q in quantities), sum(q > row.median_quantity for q in quantities)) <= 0.55 * len(year)


def test_overdue_lines_follow_late_and_repeated_steps(spark, scratch):
    """Line 1 leaves in time by a step that arrives late; line 2 falls due because time moves on."""
    step = lambda line, number, level, at, status=None, user=5: {
        "SEQAPRODET": line, "codnivel": number, "Nivel": level, "Estado": status, "usuario": user, "fechaModi": at}
    store = TableStore(spark, f"{scratch}/store")
    waves = [([step(1, 1, 3, T(2026, 1, 1)), step(2, 1, 3, T(2026, 1, 5)), step(3, 1, 3, T(2026, 1, 1, 1)), step(9, 1, 1, T(2026, 1, 11, 1), user=6106)], {1}),
             ([step(1, 2, 8, T(2026, 1, 11), 23), step(3, 2, 9, T(2026, 1, 12), 23), step(9, 2, 1, T(2026, 1, 15))], {3}),
             ([step(9, 2, 1, T(2026, 1, 15)), step(9, 3, 1, T(2026, 1, 15, 1), user=None)], {2, 3})]
    for number, (steps, late) in enumerate(waves):
        table(spark, "niveles", *steps).write.mode("append").parquet(f"{scratch}/in")
        # the last run starts anew, so that all steps come again
        overdue.run_overdue_stream(spark, f"{scratch}/in", store, f"{scratch}/checkpoint-{number // 2}")
        assert {r[0] for r in store.read(overdue.OVERDUE, "SEQAPRODET long").collect()} == late
