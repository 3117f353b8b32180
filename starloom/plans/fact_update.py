"""Bringing the stored purchasing fact up to date without building all of it again.

Changed order lines and stock movements lead to the requisition lines whose fact rows they may alter. Only these are
computed anew, and only the request months with rows that really differ are written. Each month's old rows stay current until
the write has completed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans import purchasing
from starloom.plans.sync import month_key_of_column
from starloom.session import stored
from starloom.sources.warehouse import MonthPartitionedTable

REQUEST_DAY = "FechaRequerimiento"


def fact_table(spark, path: str) -> MonthPartitionedTable:
    """The purchasing fact, stored by the month of the request."""
    return MonthPartitionedTable(spark, path, month_key_of_column(REQUEST_DAY))


def differing_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that do not occur equally often in two tables of the same columns; NULL equals NULL."""
    counted = before.withColumn("times", F.lit(-1)).unionByName(after.withColumn("times", F.lit(1)))
    return counted.groupBy(*before.columns).agg(F.sum("times").alias("times")).where("times != 0").drop("times")


def touched_lines(po_lines: DataFrame, movement_lines: DataFrame, changed_po_lines: DataFrame, changed_movements: DataFrame) -> DataFrame:
    """Requisition lines (``touched``) whose fact rows changed order lines or movements may alter.

    Changes are given as old and new rows, ``po_lines`` and ``movement_lines`` as they are now. A movement counts for the lines that it names
    and for the order line of the movement that it replaces.
    """
    replaced = movement_lines.unionByName(changed_movements).join(
        changed_movements.select(F.col("IdDetGuiaExt").alias("replaced")), F.col("IdDetGuia") == F.col("replaced"), "left_semi")
    named = changed_movements.select(F.explode(F.array("seqaprodet_de10", "SEQLIQ")).alias("named")) \
        .unionByName(replaced.select(F.col("SEQLIQ").alias("named"))).where("named is not null").distinct()
    served = po_lines.unionByName(changed_po_lines).select("SEQAPRODET", "Y20005").join(named, F.col("Y20005") == F.col("named"), "left_semi")
    return named.toDF("touched").unionByName(served.select(F.col("SEQAPRODET").alias("touched"))) \
        .unionByName(changed_po_lines.select(F.col("SEQAPRODET").alias("touched"))).distinct()


def update_purchases(table: MonthPartitionedTable, tables: Mapping[str, DataFrame], changed_po_lines: DataFrame,
                     changed_movements: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Update the stored fact, and return the ``refreshed`` ids of requisition lines whose rows were replaced.

    ``tables`` are the source tables as they are now, under their own names. The changes are stored first, because finding them
    may take a comparison of whole tables and they are needed more than once.
    """
    changed_po_lines, changed_movements = stored(changed_po_lines, "changed-po-lines"), stored(changed_movements, "changed-movements")
    touched = stored(touched_lines(tables["de20"], tables["de10"], changed_po_lines, changed_movements), "touched-lines")
    only = lambda df: df.join(touched, df["SEQAPRODET"] == touched["touched"], "left_semi")
    fresh = stored(purchasing.fact_purchases(
        tables["almpedidocab"], tables["comaproreqcab"], only(tables["comaproreqdet"]), only(tables["niveles"]), tables["ca20"],
        only(tables["de20"]), tables["ca10"], tables["de10"], tables["ma50"], tables["ma04"], tables["ma02"], tables["ma00"], as_of), "fresh-rows")
    old = table.read(fresh.schema)
    old_rows = old.join(touched, old["IdFactCompras"] == touched["touched"], "left_semi")
    changed = differing_rows(old_rows, fresh).select("IdFactCompras", REQUEST_DAY)
    changed = stored(changed.groupBy(F.col("IdFactCompras").alias("refreshed")).agg(F.collect_set(F.trunc(REQUEST_DAY, "month")).alias("months")), "changed-lines")
    months = [m.month.year * 100 + m.month.month for m in changed.select(F.explode("months").alias("month")).distinct().collect()]
    if months:
        current = table.read(fresh.schema, months)
        kept = current.join(changed, current["IdFactCompras"] == changed["refreshed"], "left_anti")
        table.write(kept.unionByName(fresh.join(changed, fresh["IdFactCompras"] == changed["refreshed"], "left_semi")), months, "FactCompras")
    return changed.select("refreshed")
