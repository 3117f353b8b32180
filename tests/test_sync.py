"""Change sets, sync policies and the continuous append, on rows built here."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.changes import keyed_delete, keyed_update, snapshot_diff
from starloom.plans import hr, sync
from starloom.sources.warehouse import TableStore
from starloom.streaming.append import append_new_keys_batch, run_append_stream
from tests.test_fact_update import counted

SCHEMA = "k long, v string"


def rows(df):
    return sorted(df.collect(), key=lambda r: (r[0] is None, r[0] if r[0] is not None else 0))


def test_diff_classifies_insert_update_delete(spark):
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA)
    tgt = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], SCHEMA)
    assert rows(snapshot_diff(src, tgt, ["k"]).select("k", "change_type", "v")) == [
        (1, "insert", "a"), (3, "update", None), (4, "delete", "d")]


def test_diff_compares_null_and_case_exactly(spark):
    src = spark.createDataFrame([(1, None, "a"), (2, "X", "y")], "k long, p string, q string")
    tgt = spark.createDataFrame([(1, "a", None), (2, "x", "y")], "k long, p string, q string")
    assert [r.change_type for r in rows(snapshot_diff(src, tgt, ["k"]))] == ["update", "update"]


def test_diff_fails_on_repeated_key(spark):
    src = spark.createDataFrame([(1, "a"), (1, "b")], SCHEMA)
    tgt = spark.createDataFrame([(1, "a")], SCHEMA)
    with pytest.raises(Exception, match="repeated key"):
        snapshot_diff(src, tgt, ["k"]).collect()


def test_mirror_equals_source_and_is_idempotent(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], SCHEMA))
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA)
    report = sync.mirror_table(store, "t", src, ["k"])
    assert (report.inserted, report.updated, report.deleted) == (1, 1, 1)
    assert rows(store.read("t", SCHEMA)) == rows(src)
    again = sync.mirror_table(store, "t", src, ["k"])
    assert (again.inserted, again.updated, again.deleted) == (0, 0, 0)


def test_mirror_keeps_unmapped_columns(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "old", "keep")], "k long, v string, extra string"))
    sync.mirror_table(store, "t", spark.createDataFrame([(1, "new"), (2, "x")], SCHEMA), ["k"], ["k", "v"])
    assert rows(store.read("t", "k long, v string, extra string")) == [(1, "new", "keep"), (2, "x", None)]


def test_mirror_with_empty_source_empties_target(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    sync.mirror_table(store, "t", spark.createDataFrame([], SCHEMA), ["k"])
    assert store.read("t", SCHEMA).count() == 0


def test_insert_only_never_touches_existing_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], SCHEMA))
    src = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], SCHEMA)
    assert sync.insert_new_keys(store, "t", src, ["k"]).rows_loaded == 1
    assert rows(store.read("t", SCHEMA)) == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]
    assert sync.insert_new_keys(store, "t", src, ["k"]).rows_loaded == 0


def test_replace_month_clears_month_even_without_source_rows(spark, scratch):
    ddl = "id long, day int"
    store = TableStore(spark, scratch)
    store.replace("shifts", spark.createDataFrame([(1, 20260515), (2, 20260610), (3, None)], ddl))
    src = spark.createDataFrame([(9, 20260520)], ddl)
    hr_month = sync.month_of_date_key("day")
    sync.replace_month(store, "shifts", src, dt.date(2026, 6, 15), hr_month)
    assert rows(store.read("shifts", ddl)) == [(1, 20260515), (3, None)]


def test_keyed_update_sets_null_and_never_inserts(spark):
    tgt = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "k long, v string, n int")
    upd = spark.createDataFrame([(1, None), (9, "z")], SCHEMA)
    assert rows(keyed_update(tgt, upd, ["k"])) == [(1, None, 5), (2, "b", 6)]


def test_keyed_delete_composite_null_safe(spark):
    tgt = spark.createDataFrame([(1, None, "a"), (1, 2, "b"), (3, 4, "c")], "x long, y long, v string")
    keys = spark.createDataFrame([(1, None), (1, None), (7, 7)], "x long, y long")
    assert rows(keyed_delete(tgt, keys, ["x", "y"])) == [(1, 2, "b"), (3, 4, "c")]


def test_failed_refresh_keeps_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.createDataFrame([(2, "b")], SCHEMA).withColumn(
        "v", F.when(F.col("k") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("v")))
    with pytest.raises(Exception):
        sync.full_refresh(store, "t", bad)
    assert rows(store.read("t", SCHEMA)) == [(1, "a")]


def test_failed_append_adds_no_rows(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    bad = spark.range(0, 64, numPartitions=8).select(
        F.col("id").alias("k"),
        F.when(F.col("id") == 63, F.raise_error(F.lit("boom"))).otherwise(F.lit("x")).alias("v"))
    with pytest.raises(Exception):
        sync.append_rows(store, "t", bad)
    assert rows(store.read("t", SCHEMA)) == [(1, "a")]


def test_append_drops_helper_and_ignores_empty_input(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], SCHEMA))
    sync.append_rows(store, "t", spark.createDataFrame([(1, "a", "h")], "k long, v string, hash string"))
    sync.append_rows(store, "t", spark.createDataFrame([], "k long, v string, hash string"))
    assert rows(store.read("t", SCHEMA)) == [(1, "a"), (1, "a")]


def test_calendar_increment_appends_missing_days_in_band(spark, scratch):
    ddl = ("idtiempo int, Fecha date, anual int, Mes int, NMes string, Dia int, NDiaSemana string, "
           "NTrimestre string, NSemana string")
    days = [(20240101, dt.date(2024, 1, 1), 2024), (20300101, dt.date(2030, 1, 1), 2030),
            (20250101, dt.date(2025, 1, 1), 2025)]
    source = spark.createDataFrame([(k, d, y, 1, "Enero", 1, "x", "T1", "Sem1") for k, d, y in days], ddl)
    store = TableStore(spark, scratch)
    store.replace("DimTiempo", hr.calendar_rows_in_band(source, "2026-06-15").where("IdDimTiempo = 20240101"))
    hr.calendar_increment(store, source, "2026-06-15")
    got = sorted(r[0] for r in store.read("DimTiempo", hr.calendar_rows_in_band(source, "2026-06-15").schema).collect())
    assert got == [20240101, 20250101]


def test_stream_append_survives_restart_and_replay(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("t", spark.createDataFrame([(1, "old")], SCHEMA))
    incoming, checkpoint = os.path.join(scratch, "in"), os.path.join(scratch, "ckpt")
    spark.createDataFrame([(1, "new"), (2, "b")], SCHEMA).write.parquet(incoming, mode="append")
    run_append_stream(spark, incoming, SCHEMA, store, "t", ["k"], checkpoint)
    spark.createDataFrame([(2, "again"), (3, "late")], SCHEMA).write.parquet(incoming, mode="append")
    run_append_stream(spark, incoming, SCHEMA, store, "t", ["k"], checkpoint)
    run_append_stream(spark, incoming, SCHEMA, store, "t", ["k"], os.path.join(scratch, "fresh-ckpt"))
    assert rows(store.read("t", SCHEMA)) == [(1, "old"), (2, "b"), (3, "late")]


@pytest.mark.parametrize("prefer", [None, ["v"]])
def test_stream_batch_is_computed_once(spark, scratch, prefer):
    """Rows that arrive twice and rows without a key count once."""
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "old"), (9, "old")], SCHEMA))
    arrived = [(1, "new"), (2, "b"), (2, "b"), (None, "n"), (None, "n"), (3, None)] + [(2, "c"), (3, "c")] * bool(prefer)
    batch, seen = counted(spark.createDataFrame(arrived, SCHEMA))
    append_new_keys_batch(store, "t", ["k"], prefer=prefer and [F.col(c) for c in prefer])(batch, 0)
    assert seen.value == len(arrived)
    assert rows(store.read("t", SCHEMA)) == [(1, "old"), (2, "b"), (3, None), (9, "old"), (None, "n")]
    append_new_keys_batch(store, "t", ["k"])(spark.createDataFrame([], SCHEMA), 1)
    assert store.read("t", SCHEMA).count() == 5


def test_month_partitioned_replacement_writes_only_that_month(spark, scratch):
    from starloom.sources.warehouse import MonthPartitionedTable
    ddl = "id long, t timestamp_ntz"
    table = MonthPartitionedTable(spark, scratch, sync.month_key_of_column("t"))
    table.write(spark.createDataFrame([(1, dt.datetime(2026, 5, 3)), (2, dt.datetime(2026, 6, 3)), (3, None)], ddl))
    report = sync.replace_month_partition(
        table, spark.createDataFrame([(9, dt.datetime(2026, 6, 20)), (8, dt.datetime(2026, 7, 1))], ddl), "2026-06-15", "t")
    assert report.rows_loaded == 1
    assert rows(table.read(ddl)) == [(1, dt.datetime(2026, 5, 3)), (3, None), (9, dt.datetime(2026, 6, 20))]
    sync.replace_month_partition(table, spark.createDataFrame([], ddl), "2026-05-01", "t")
    assert rows(table.read(ddl)) == [(3, None), (9, dt.datetime(2026, 6, 20))]
    bad = spark.createDataFrame([(7, dt.datetime(2026, 6, 1))], ddl).withColumn(
        "id", F.raise_error(F.lit("boom")).cast("long"))
    with pytest.raises(Exception):
        sync.replace_month_partition(table, bad, "2026-06-01", "t")
    assert rows(table.read(ddl)) == [(3, None), (9, dt.datetime(2026, 6, 20))]


def test_replaced_month_reaches_the_source_scan(spark, scratch):
    """Other months of the source are not read, whether months come from times or from date keys."""
    from starloom.functions.dates import in_month, in_month_key
    spark.createDataFrame([(20260603, dt.datetime(2026, 6, 3))], "k int, t timestamp_ntz").write.parquet(f"{scratch}/s")
    source = spark.read.parquet(f"{scratch}/s")
    plan = lambda test: source.where(test)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t,2026-06-01T00:00)" in plan(in_month(source["t"], dt.date(2026, 6, 15)))
    assert "GreaterThanOrEqual(k,20260600)" in plan(in_month_key(source["k"], dt.date(2026, 6, 15)))


def test_insert_only_key_range_matches_unbounded_with_nulls_and_composite_keys(spark, scratch):
    ddl = "a int, b string, v string"
    target_rows = [(1, "x", "t1"), (5, None, "t5"), (None, "y", "tn"), (9, "z", "t9"), (3, "x", "t3")]
    source_rows = [(1, "x", "s1"), (5, None, "s5"), (None, "y", "sn"), (None, None, "snn"),
                   (4, "q", "s4"), (4, "q", "s4")]
    got = {}
    for bounded in (True, False):
        store = TableStore(spark, os.path.join(scratch, str(bounded)))
        store.replace("t", spark.createDataFrame(target_rows, ddl))
        src = spark.createDataFrame(source_rows, ddl).dropDuplicates(["a", "b"])
        sync.insert_new_keys(store, "t", src, ["a", "b"], bound_target=bounded)
        got[bounded] = sorted(map(tuple, store.read("t", ddl).collect()), key=repr)
    assert got[True] == got[False]
    assert sorted(r[2] for r in got[True]) == ["s4", "snn", "t1", "t3", "t5", "t9", "tn"]


def test_insert_only_key_range_reaches_the_target_scan(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(0, 1000).select(F.col("id").alias("k"), F.lit("old").alias("v")))
    target = store.read("t", SCHEMA)
    batch = spark.createDataFrame([(990, "a"), (1200, "b")], SCHEMA)
    plan = target.where(sync.source_key_range(batch, target, ["k"]))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(k,990)" in plan and "LessThanOrEqual(k,1200)" in plan
    empty = spark.createDataFrame([], SCHEMA)
    assert target.where(sync.source_key_range(empty, target, ["k"])).count() == 0
    assert sync.insert_new_keys(store, "t", batch, ["k"]).rows_loaded == 1
