"""Checks of finished warehouse tables against each other."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.codes import code_key
from starloom.functions.text import clean_text

#: Key columns of the purchasing fact, with the dimension that each one points at.
PURCHASE_KEYS = {
    "IdDimProducto": "DimProducto", "IdDimProveedor": "DimProveedor", "IdDimMoneda": "DimMoneda",
    "IdDimFormaPago": "DimFormaPago", "IdDimTipoProyecto": "DimTipoProyecto",
    "IdDimTipoRequerimiento": "DimTipoRequerimiento", "IdDimFlujoCompra": "DimFlujoCompra", "IdDimSite": "DimSite",
    "IdDimEstadoItem": "DimEstadoCompra", "IdDimEstadoOC": "DimEstadoCompra", "IdDimEstadoAlmacen": "DimEstadoCompra",
    "IdDimPersonalGenera": "DimPersonal", "IdDimPersonalComprador": "DimPersonal", "IdDimPersonalBandeja": "DimPersonal",
}


def _comparable(column: str):
    """A key as text, so that keys of all types lie in one column; text ignores case and trailing spaces."""
    return code_key(clean_text(F.col(column).cast("string")))


def orphan_keys(fact: DataFrame, dimensions: Mapping[str, DataFrame], keys: Mapping[str, str] = PURCHASE_KEYS) -> DataFrame:
    """Per key column, the fact rows whose key is not NULL and absent from its dimension.

    A dimension's key is its column named like the dimension with ``Id`` in front. Equal keys are counted
    together before they meet the dimensions, and all key columns share one join.
    """
    pairs = F.explode(F.array(*(F.struct(F.lit(k).alias("key_column"), _comparable(k).alias("key")) for k in keys)))
    used = fact.select(pairs.alias("p")).select("p.*").groupBy("key_column", "key").agg(F.count("*").alias("rows"))
    known = None
    for name in sorted(set(keys.values())):
        own = F.array(*(F.lit(k) for k, dimension in keys.items() if dimension == name))
        part = dimensions[name].select(F.explode(own).alias("key_column"), _comparable(f"Id{name}").alias("key"))
        known = part if known is None else known.unionByName(part)
    known = known.distinct().withColumn("known", F.lit(True))
    orphan = F.col("key").isNotNull() & F.col("known").isNull()
    counted = used.join(known, ["key_column", "key"], "left").groupBy("key_column") \
        .agg(F.sum(F.when(orphan, F.col("rows")).otherwise(0)).alias("orphan_rows"))
    listed = fact.sparkSession.createDataFrame([(k,) for k in keys], "key_column string")
    return listed.join(counted, "key_column", "left").select("key_column", F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"))
