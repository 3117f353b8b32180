"""Readers and writers: delimited round trips, malformed input, range splits,
versioned tables, and the shape of the plans the jobs produce."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.text import clean_string_columns
from starloom.plans import jobs
from starloom.sources.delimited import export_delimited, read_delimited, write_delimited
from starloom.sources.scan import range_predicates

DDL = "id long, s string, q decimal(18,2)"


def test_delimited_round_trip_keeps_edge_spaces(spark, scratch):
    df = clean_string_columns(spark.createDataFrame(
        [(1, " a ,", Decimal("1.50")), (2, ",", None), (3, None, Decimal("-2.00")), (4, "x\ty", Decimal("0"))], DDL))
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    assert sorted(read_delimited(spark, path, DDL).collect()) == sorted(df.collect())
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part"))
    assert '"' not in text and "3|\\N|-2.00\n" in text


def test_export_refuses_a_folder_with_data(spark, scratch):
    df = spark.createDataFrame([(1, "a", None)], DDL)
    path = os.path.join(scratch, "out")
    write_delimited(df, path)
    with pytest.raises(Exception):
        write_delimited(df, path)


@pytest.mark.parametrize("line", ["1|a", "1|a|2.00|x", "x|a|2.00", "1|a|abc"])
def test_malformed_line_fails_the_whole_load(spark, scratch, line):
    path = os.path.join(scratch, "in")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("1|ok|1.00\n" + line + "\n")
    with pytest.raises(Exception):
        read_delimited(spark, path, DDL).collect()


# Made-up text for the round trip: arbitrary Unicode, including separators.
@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=6))
def test_export_then_load_equals_cleaned_input(spark, tmp_path_factory, texts):
    df = clean_string_columns(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DDL))
    path = str(tmp_path_factory.mktemp("rt") / "out")
    write_delimited(df, path)
    assert sorted(read_delimited(spark, path, DDL).collect()) == sorted(df.collect())


def test_range_predicates_cover_every_row_once(spark):
    df = spark.createDataFrame([(v,) for v in [None, -5, 0, 1, 9, 10, 11, 99, 1000]], "k long")
    preds = range_predicates("k", 0, 100, 4)
    counts = [df.where(p).count() for p in preds]
    assert sum(counts) == df.count() and len(preds) == 4


def test_jobs_plan_without_python_udfs_or_cartesian_products(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.repair_received_quantity, jobs.purchase_dimension_keys, jobs.po_line_movement_sums,
                jobs.note_reason_labels, jobs.header_latest_step):
        plan = job(spark, folder)._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)


def test_source_query_scan_pushes_filter_and_prunes_columns(spark, data_root):
    df = jobs.source_query_scan(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(FCHMOV), GreaterThanOrEqual(FCHMOV" in plan
    assert "ReadSchema: struct<IdDetGuia:bigint,IdCabGuia:bigint,FCHMOV:timestamp_ntz,Y10001:string,Y10079" in plan


def test_load_audit_counts_rows_and_fails_loudly(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    target = os.path.join(scratch, "audit")
    (row,) = jobs.load_audit(spark, folder, target).collect()
    assert row.table_name == "de10" and row.rows_loaded == spark.read.parquet(f"{folder}/de10.parquet").count()
    with pytest.raises(Exception):
        jobs.load_audit(spark, folder, target)


def test_warehouse_load_replaces_only_when_complete(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    first = jobs.dim_currency(spark, folder, warehouse_dir=scratch).collect()
    second = jobs.dim_currency(spark, folder, warehouse_dir=scratch).collect()
    assert sorted(first) == sorted(second) and len(first) > 0
    versions = [p for p in os.listdir(os.path.join(scratch, "DimMoneda")) if p.startswith("v")]
    assert len(versions) == 2


def test_another_separator_is_cleaned_from_the_text_and_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, "a;b|c", Decimal("1.50")), (2, None, None)], DDL)
    path = os.path.join(scratch, "out")
    export_delimited(df, path, sep=";")
    assert sorted(map(tuple, read_delimited(spark, path, DDL, sep=";").collect())) == [(1, "a b c", Decimal("1.50")), (2, None, None)]
    with pytest.raises(ValueError):
        write_delimited(df, os.path.join(scratch, "other"), sep=".")
