"""Loads that must fail rather than lose rows, and results that must not depend on a machine's time zone."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from starloom.functions.fingerprint import fingerprint
from starloom.operators.changes import keyed_update
from starloom.plans import sync
from starloom.sources.delimited import read_delimited, write_delimited
from starloom.sources.erp import ErpExtract
from starloom.sources.warehouse import TableStore


def test_date_bounds_in_another_time_zone():
    code = textwrap.dedent("""
        from starloom.functions.dates import in_month, in_rolling_years, in_year_band, since
        from starloom.session import build_session
        spark = build_session("local[1]", shuffle_partitions=1)
        days = ["2022-12-31 23:00:00", "2024-12-31 23:59:59", "2025-01-01 00:00:00", "2026-12-31 23:59:59", "2027-01-01 00:00:00"]
        t = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, d string").selectExpr("i", "cast(d as timestamp_ntz) t")
        for test in (in_rolling_years("t", "2026-06-01"), in_year_band("t", "2026-06-01"), in_month("t", "2025-01-20"), since("t", "2025-01-01")):
            print("KEPT", [r.i for r in t.where(test).orderBy("i").collect()])
    """)
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "America/Lima"}, capture_output=True, text=True,
                         cwd=os.path.dirname(os.path.dirname(__file__)), check=True).stdout
    assert [line for line in out.splitlines() if line.startswith("KEPT")] == [
        "KEPT [2, 3]", "KEPT [1, 2, 3, 4]", "KEPT [2]", "KEPT [2, 3, 4]"]


def test_fingerprint_ignores_the_session_time_zone(spark):
    times = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-03-08 03:30:00.5",)], "s string") \
        .select(F.col("s").cast("timestamp_ntz").alias("t"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    expected = [r[0] for r in times.select(fingerprint(times, ["t"])).collect()]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        found = [r[0] for r in times.select(fingerprint(times, ["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == expected and len(set(found)) == 2


@pytest.mark.parametrize("line", ["1", "1|a|b", "x|a"])
@pytest.mark.parametrize("action", [lambda d: d.collect(), lambda d: d.count(), lambda d: d.select("id").collect()])
def test_malformed_lines_fail_every_action(spark, scratch, line, action):
    with open(os.path.join(scratch, "rows.csv"), "w") as out:
        out.write(f"1|a\n{line}\n")
    with pytest.raises(Exception):
        action(read_delimited(spark, scratch, "id int, name string"))


def test_single_column_round_trip(spark, scratch):
    rows = spark.createDataFrame([(" ",), ("a",), (None,)], "name string")
    write_delimited(rows, os.path.join(scratch, "t"))
    assert sorted(map(repr, read_delimited(spark, os.path.join(scratch, "t"), "name string").collect())) == sorted(map(repr, rows.collect()))


def test_absent_source_column_is_named(spark, scratch, data_root):
    ErpExtract(spark, f"{data_root}/sf0.001").ma02.drop("Y02002").write.parquet(f"{scratch}/ma02.parquet")
    with pytest.raises(ValueError, match="Y02002"):
        ErpExtract(spark, scratch).ma02


def test_repeated_new_keys(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "old")], "k int, v string"))
    twice = spark.createDataFrame([(1, "x"), (2, "b"), (2, "a")], "k int, v string")
    with pytest.raises(Exception, match="repeated key"):
        sync.insert_new_keys(store, "t", twice, ["k"])
    assert sync.insert_new_keys(store, "t", twice, ["k"], prefer=[F.col("v")]).rows_loaded == 1
    assert sorted(map(tuple, store.read("t", "k int, v string").collect())) == [(1, "old"), (2, "a")]


def test_update_of_an_unknown_column_fails(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    with pytest.raises(ValueError, match="w"):
        keyed_update(target, spark.createDataFrame([(1, "b")], "k int, w string"), ["k"])
