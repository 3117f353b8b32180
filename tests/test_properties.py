"""Properties of the syncs and the repair, over generated or extract data."""

from __future__ import annotations

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.functions.dates import in_month
from starloom.operators.changes import mirror, mirror_state, replace_period, snapshot_diff
from starloom.plans import purchasing
from starloom.sources.erp import ErpExtract

SCHEMA = "k long, v string"

snapshots = st.dictionaries(st.integers(0, 12), st.one_of(st.none(), st.sampled_from(["a", "A", "b", ""])),
                            max_size=8)


@settings(max_examples=10, deadline=None)
@given(snapshots, snapshots)
def test_mirror_yields_the_source_and_diff_counts_agree(spark, source, target):
    src = spark.createDataFrame(list(source.items()), SCHEMA)
    tgt = spark.createDataFrame(list(target.items()), SCHEMA)
    assert sorted(mirror_state(mirror(src, tgt, ["k"])).collect()) == sorted(src.collect())
    changes = {r.k: r.change_type for r in snapshot_diff(src, tgt, ["k"]).collect()}
    expected = {k: "insert" for k in source.keys() - target.keys()}
    expected |= {k: "delete" for k in target.keys() - source.keys()}
    expected |= {k: "update" for k in source.keys() & target.keys() if source[k] != target[k]}
    assert changes == expected


def test_repair_is_idempotent(spark, data_root):
    erp = ErpExtract(spark, os.path.join(data_root, "sf0.01"))
    once = purchasing.repaired_po_lines(erp.de20, erp.ca20, erp.de10, erp.ca10)
    twice = purchasing.repaired_po_lines(once, erp.ca20, erp.de10, erp.ca10)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_month_replacement_never_alters_other_months(spark, data_root):
    de10 = ErpExtract(spark, os.path.join(data_root, "sf0.01")).de10
    month = dt.date(2026, 6, 1)
    target = de10.where("IdDetGuia % 5 <> 0")
    result = replace_period(target, de10, in_month(target["FCHMOV"], month), in_month(de10["FCHMOV"], month))
    def outside(df):
        return df.where(~in_month(df["FCHMOV"], month))
    assert sorted(outside(result).collect()) == sorted(outside(target).collect())
    assert result.where(in_month(result["FCHMOV"], month)).count() == de10.where(in_month(de10["FCHMOV"], month)).count()
