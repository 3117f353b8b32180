"""Table synchronisation policies applied to versioned tables.

Three policies keep a target in step with a source:

* mirror: inserts, updates and deletes by key, so the mapped columns equal
  the source; unmapped target columns keep their values.
* insert only: source rows whose key the target lacks are appended; changed
  and vanished rows are left alone.
* replace period: one calendar month of the target is replaced by that month
  of the source, with no key.

Every policy computes its change set once, in one distributed plan, and writes
once: mirror and replace-period write the next state as a new version (never
over the version being read), insert-only appends new files. Change counts
come from the write through an ``Observation``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from starloom.functions.dates import as_date, in_month, in_month_key, wall_clock
from starloom.operators.changes import (change_counts, fail_on_repeated_keys, first_per_key, keyed_delete, keyed_update, mirror,
                                        mirror_state, new_keys_only, predicate_delete,
                                        replace_period)
from starloom.operators.columns import drop_helpers
from starloom.sources.warehouse import (LoadReport, MonthPartitionedTable, TableStore,
                                        current_version)


@dataclass
class SyncReport:
    """What one synchronisation changed in its target."""

    table_name: str
    inserted: int
    updated: int
    deleted: int


def mirror_table(store: TableStore, table: str, source: DataFrame, keys: Sequence[str],
                 mapped: Sequence[str] | None = None) -> SyncReport:
    """Mirror ``source`` into ``table`` on the mapped columns, in one write.

    The source must be complete: a key it lacks is deleted from the target.
    """
    target = store.read(table, target_schema(store, table, source))
    changed = mirror(source, target, keys, mapped)
    obs = Observation(f"mirror_{table}")
    observed = changed.observe(obs, *change_counts())
    store.replace(table, mirror_state(observed))
    counts = obs.get
    return SyncReport(table, int(counts.get("inserts") or 0), int(counts.get("updates") or 0),
                      int(counts.get("deletes") or 0))


def insert_new_keys(store: TableStore, table: str, source: DataFrame,
                    keys: Sequence[str], bound_target: bool = True,
                    prefer: Sequence[Column] | None = None,
                    schema: StructType | None = None) -> LoadReport:
    """Append the source rows whose key the target lacks; report how many.

    A new key that the source holds twice fails the load, unless ``prefer`` gives
    an ordering: then the key's first row by it is appended.

    Existing files are never rewritten, so changed and target-only rows stay
    as they are; running it again appends nothing.

    With ``bound_target`` the target is first narrowed to the source's key
    range (see ``source_key_range``), so a small batch of recent keys reads
    and shuffles only the matching part of a large target.

    ``schema`` is the target's; without it, the target's file footers are read.
    """
    target = store.read(table, schema or target_schema(store, table, source))
    if bound_target:
        target = target.where(source_key_range(source, target, keys))
    fresh = new_keys_only(source.select(*target.columns), target, keys)
    fresh = first_per_key(fresh, keys, prefer) if prefer else fail_on_repeated_keys(fresh, keys, "source")
    return store.append(table, fresh)


def source_key_range(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> Column:
    """A predicate on ``target`` that is true on every row whose key could occur in ``source``.

    One aggregate job (partial per task, one row at the end) gives each key
    column's smallest and largest source value and whether the source holds a
    NULL there. A target row with any key column outside that range cannot
    match. The bounds are literals of the target column's own type, so the
    range reaches the Parquet scan as pushed filters and row groups whose
    statistics lie outside it are skipped.
    """
    aggs = []
    for i, k in enumerate(keys):
        aggs += [F.min(k).alias(f"lo{i}"), F.max(k).alias(f"hi{i}"),
                 F.max(F.col(k).isNull().cast("int")).alias(f"null{i}")]
    bounds = source.agg(*aggs).first()
    cond = F.lit(True)
    for i, k in enumerate(keys):
        lo, hi = bounds[f"lo{i}"], bounds[f"hi{i}"]
        key_type = target.schema[k].dataType
        literal = wall_clock if isinstance(key_type, TimestampNTZType) else lambda v: F.lit(v).cast(key_type)
        inside = F.col(k).between(literal(lo), literal(hi)) if lo is not None else F.lit(False)
        if bounds[f"null{i}"] == 1:
            inside = inside | F.col(k).isNull()
        cond = cond & inside
    return cond


def replace_month(store: TableStore, table: str, source: DataFrame, month: dt.date | str,
                  in_month_of) -> LoadReport:
    """Replace one calendar month of ``table`` with that month of ``source``.

    ``in_month_of(df, month)`` returns the month test for a DataFrame's rows.
    Rows of other months are carried over unchanged into the new version; an
    empty source month leaves the month empty.
    """
    target = store.read(table, target_schema(store, table, source))
    nxt = replace_period(target, source, in_month_of(target, month), in_month_of(source, month))
    return store.replace(table, nxt)


def replace_month_partition(table: MonthPartitionedTable, source: DataFrame,
                            month: dt.date | str, column: str) -> LoadReport:
    """Replace one calendar month of a month-partitioned table with that month of
    ``source``: only the month is written, other months are not even read, and
    an empty source month leaves the month empty.

    ``column`` is the date, timestamp or ``yyyyMMdd`` key that the months come from; its
    bounds reach the source's scan, so other months are not read there either."""
    d = as_date(month)
    in_range = in_month_key if isinstance(source.schema[column].dataType, IntegralType) else in_month
    return table.write(source.where(in_range(source[column], d)), months=[d.year * 100 + d.month], name="month")


def month_key_of_column(column: str):
    """``yyyyMM`` of a timestamp or date column, as a table's month function."""
    def key(df: DataFrame) -> Column:
        return F.year(df[column]) * 100 + F.month(df[column])
    return key


def month_key_of_date_key(column: str):
    """``yyyyMM`` of a ``yyyyMMdd`` integer column, as a table's month function."""
    def key(df: DataFrame) -> Column:
        return F.floor(df[column] / 100).cast("int")
    return key


def update_by_key(store: TableStore, table: str, updates: DataFrame,
                  keys: Sequence[str]) -> LoadReport:
    """Set the update rows' columns on target rows with the same key; never insert."""
    target = store.read(table, _stored_schema(store, table))
    return store.replace(table, keyed_update(target, updates, keys))


def delete_by_key(store: TableStore, table: str, key_rows: DataFrame,
                  keys: Sequence[str]) -> LoadReport:
    """Remove target rows whose key is listed (NULL key parts match NULL)."""
    target = store.read(table, _stored_schema(store, table))
    return store.replace(table, keyed_delete(target, key_rows, keys))


def delete_where(store: TableStore, table: str, predicate_of) -> LoadReport:
    """Remove target rows for which ``predicate_of(df)`` is true; unknown stays."""
    target = store.read(table, _stored_schema(store, table))
    return store.replace(table, predicate_delete(target, predicate_of(target)))


def full_refresh(store: TableStore, table: str, rows: DataFrame) -> LoadReport:
    """Replace every row of ``table``; the old version stays current until the new
    one is complete, and an empty input leaves the table empty."""
    return store.replace(table, rows)


def append_rows(store: TableStore, table: str, rows: DataFrame,
                helpers: Sequence[str] = ("hash",)) -> LoadReport:
    """Append rows without their helper columns; existing files are untouched."""
    return store.append(table, drop_helpers(rows, helpers))


def _stored_schema(store: TableStore, table: str):
    """Schema of a Parquet table's current version (read from file footers only)."""
    if store.fmt != "parquet":
        raise ValueError("keyed changes need a Parquet table")
    path = current_version(store.spark, store.table_path(table))
    if path is None:
        raise ValueError(f"table {table} has no committed version")
    return store.spark.read.parquet(path).schema


def target_schema(store: TableStore, table: str, source: DataFrame) -> StructType:
    """Schema of a stored table, or the source's if there is no such table yet."""
    if store.exists(table) and store.fmt == "parquet":
        return _stored_schema(store, table)
    return source.schema


def month_of_column(column: str):
    """Month test on a timestamp or date column, for ``replace_month``."""
    def test(df: DataFrame, month) -> Column:
        return in_month(df[column], month)
    return test


def month_of_date_key(column: str):
    """Month test on a ``yyyyMMdd`` integer key column, for ``replace_month``."""
    def test(df: DataFrame, month) -> Column:
        return in_month_key(df[column], month)
    return test


__all__ = ["SyncReport", "append_rows", "delete_by_key", "delete_where", "full_refresh",
           "insert_new_keys", "mirror_table", "month_key_of_column", "month_key_of_date_key",
           "month_of_column", "month_of_date_key", "replace_month", "replace_month_partition",
           "source_key_range", "target_schema", "update_by_key"]
