"""Change sets between snapshots, and their application to a target.

Keys are matched with NULL equal to NULL. Each operator is one lazy plan:
a full outer, left or anti join on the keys, with no driver-side loop, so it
scales with the cluster. Keys must be unique on the side where a repeat would
change the meaning (both snapshots of a diff, the update rows of a keyed
update); a repeat fails the job instead of silently multiplying rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, NumericType, StringType, TimestampNTZType,
                               TimestampType)

_SRC = "__src_"
_TGT = "__tgt_"
_HAS_SRC = "__in_source"
_HAS_TGT = "__in_target"

INSERT, UPDATE, DELETE = "insert", "update", "delete"


def _zero_of(data_type):
    """A literal of ``data_type`` that stands in for NULL in a surrogate key, or None."""
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, BooleanType):
        return F.lit(False)
    if isinstance(data_type, DateType):
        return F.lit(dt.date(1970, 1, 1))
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.lit(dt.datetime(1970, 1, 1)).cast(data_type)
    return None


def _keyed_side(df: DataFrame, keys: Sequence[str], prefix: str, flag: str,
                check_unique: bool, side: str) -> tuple[DataFrame, list[str]]:
    """Prefix every column and add null-safe surrogate key columns.

    Each key becomes a value column (NULL replaced by a typed zero) and a NULL
    flag, so plain equality on the pair matches NULL with NULL. Both the
    repeated-key check (a window partitioned by the surrogates) and the join
    that follows use these same columns, so the side is shuffled and sorted
    once. A key seen twice raises when the plan runs.
    """
    out = df.select([F.col(c).alias(prefix + c) for c in df.columns] + [F.lit(True).alias(flag)])
    helpers = []
    for k in keys:
        zero = _zero_of(df.schema[k].dataType)
        if zero is None:
            raise TypeError(f"key column {k} of type {df.schema[k].dataType} cannot be matched null-safely")
        value, is_null = f"{prefix}_kv_{k}", f"{prefix}_kn_{k}"
        out = out.withColumns({value: F.coalesce(F.col(prefix + k), zero),
                               is_null: F.col(prefix + k).isNull()})
        helpers += [value, is_null]
    if check_unique:
        # On valid input every window group holds one row; a larger group is
        # exactly the repeated key being reported, so no result ever depends
        # on gathering a big group in one task.
        count = F.count(F.lit(1)).over(Window.partitionBy(*helpers))
        guard = F.when(F.col(f"{prefix}_n") > 1,
                       F.raise_error(F.lit(f"repeated key in {side}"))).otherwise(F.lit(True))
        out = out.withColumn(f"{prefix}_n", count).where(guard).drop(f"{prefix}_n")
    return out, helpers


def fail_on_repeated_keys(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """``df`` unchanged, failing when the plan runs if a key occurs twice."""
    out, _ = _keyed_side(df, keys, "__chk_", "__chk_flag", True, side)
    return out.select([F.col("__chk_" + c).alias(c) for c in df.columns])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by an ordering."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("__place", place).where("__place = 1").drop("__place")


def _differs(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(_SRC + c).eqNullSafe(F.col(_TGT + c))
    return cond


def _paired(source: DataFrame, target: DataFrame, keys: Sequence[str],
            check_unique: bool) -> DataFrame:
    s, s_keys = _keyed_side(source, keys, _SRC, _HAS_SRC, check_unique, "source")
    t, t_keys = _keyed_side(target, keys, _TGT, _HAS_TGT, check_unique, "target")
    cond = None
    for a, b in zip(s_keys, t_keys):
        c = s[a] == t[b]
        cond = c if cond is None else cond & c
    return s.join(t, cond, "full").drop(*s_keys, *t_keys)


def _change_type(compare: Sequence[str]) -> Column:
    has_s, has_t = F.col(_HAS_SRC).isNotNull(), F.col(_HAS_TGT).isNotNull()
    return (F.when(has_s & ~has_t, F.lit(INSERT))
            .when(~has_s & has_t, F.lit(DELETE))
            .when(_differs(compare), F.lit(UPDATE)))


def snapshot_diff(source: DataFrame, target: DataFrame, keys: Sequence[str],
                  columns: Sequence[str] | None = None, check_unique: bool = True) -> DataFrame:
    """Classify differences into ``insert``, ``update`` and ``delete`` rows.

    ``columns`` (default: every column of the source) are the compared and
    returned columns; keys come first in the source's order. Inserts and
    updates carry source values, deletes target values; equal rows are absent.
    Comparison is exact: NULL equals NULL, text is case-sensitive.
    """
    columns = list(columns or source.columns)
    compare = [c for c in columns if c not in keys]
    paired = _paired(source.select(*columns), target.select(*columns), keys, check_unique)
    ctype = _change_type(compare)
    from_target = F.col(_HAS_SRC).isNull()
    out = [ctype.alias("change_type")] + [
        F.when(from_target, F.col(_TGT + c)).otherwise(F.col(_SRC + c)).alias(c) for c in columns]
    return paired.select(*out).where(F.col("change_type").isNotNull())


def mirror(source: DataFrame, target: DataFrame, keys: Sequence[str],
           mapped: Sequence[str] | None = None, check_unique: bool = True) -> DataFrame:
    """Next state of ``target`` after applying the source's changes on ``mapped``.

    Inserts and updates take the source's mapped values, deletes remove the
    target-only keys, and target columns outside ``mapped`` keep their values
    (NULL for inserted rows). The result carries a ``change_type`` column
    (NULL for unchanged rows, ``delete`` rows still present) so a writer can
    count the changes in the same pass; ``mirror_state`` drops them.
    """
    mapped = list(mapped or source.columns)
    compare = [c for c in mapped if c not in keys]
    paired = _paired(source.select(*mapped), target, keys, check_unique)
    ctype = _change_type(compare)
    out = [ctype.alias("change_type")]
    for c in target.columns:
        if c in mapped:
            out.append(F.when(F.col(_HAS_SRC).isNotNull(), F.col(_SRC + c))
                       .otherwise(F.col(_TGT + c)).alias(c))
        else:
            out.append(F.col(_TGT + c).alias(c))
    return paired.select(*out)


def mirror_state(changed: DataFrame) -> DataFrame:
    """Rows that remain after a mirror, without the change marker."""
    return (changed.where(F.col("change_type").isNull() | (F.col("change_type") != DELETE))
            .drop("change_type"))


def change_counts() -> list[Column]:
    """Aggregate expressions counting inserts, updates and deletes of a mirror."""
    return [F.sum(F.when(F.col("change_type") == t, 1).otherwise(0)).alias(f"{t}s")
            for t in (INSERT, UPDATE, DELETE)]


def new_keys_only(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key the target lacks (NULL keys match NULL)."""
    t = target.select([F.col(k).alias(_TGT + k) for k in keys])
    cond = None
    for k in keys:
        c = source[k].eqNullSafe(t[_TGT + k])
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left_anti")


def replace_period(target: DataFrame, source: DataFrame, in_period_target: Column,
                   in_period_source: Column) -> DataFrame:
    """Target rows outside the period, plus every source row inside it.

    A row whose period test is unknown (NULL date) counts as outside, so it is
    kept in the target and not taken from the source. An empty source period
    empties that period of the target.
    """
    kept = target.where(~F.coalesce(in_period_target, F.lit(False)))
    fresh = source.where(F.coalesce(in_period_source, F.lit(False))).select(*target.columns)
    return kept.unionByName(fresh)


def keyed_update(target: DataFrame, updates: DataFrame, keys: Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """Set the update rows' non-key columns on target rows with the same key.

    A NULL in an update row is a value to set. Update rows matching no target
    row add nothing; target rows keep their place in the column order. An update
    column that the target lacks is an error, but for the ``hash`` helper.
    """
    sets = [c for c in updates.columns if c not in keys]
    unknown = set(sets) - set(target.columns) - {"hash"}
    if unknown:
        raise ValueError(f"the target has no columns {sorted(unknown)}")
    u, u_keys = _keyed_side(updates, keys, _SRC, _HAS_SRC, check_unique, "updates")
    t, t_keys = _keyed_side(target, keys, _TGT, _HAS_TGT, False, "target")
    cond = None
    for a, b in zip(t_keys, u_keys):
        c = t[a] == u[b]
        cond = c if cond is None else cond & c
    joined = t.join(u, cond, "left")
    matched = F.col(_HAS_SRC).isNotNull()
    return joined.select([
        F.when(matched, F.col(_SRC + c)).otherwise(F.col(_TGT + c)).cast(target.schema[c].dataType).alias(c)
        if c in sets else F.col(_TGT + c).alias(c)
        for c in target.columns])


def keyed_delete(target: DataFrame, key_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key is not listed in ``key_rows`` (NULL matches NULL)."""
    return new_keys_only(target, key_rows.select(*keys), keys)


def predicate_delete(target: DataFrame, predicate: Column) -> DataFrame:
    """Target rows for which ``predicate`` is not true; unknown counts as not true."""
    return target.where(~F.coalesce(predicate, F.lit(False)))


def update_from_lookup(target: DataFrame, lookup: DataFrame, on: Column, column: str,
                       condition: Column, value: Column) -> DataFrame:
    """Recompute ``column`` from a joined lookup on rows where ``condition`` holds.

    The lookup must hold at most one row per target row (aggregate it first),
    so the left join never multiplies rows; rows failing the condition, or
    without a lookup row, keep their value. Column order and types are kept.
    """
    joined = target.join(lookup, on, "left")
    return joined.select([
        F.when(condition, value).otherwise(target[c]).cast(target.schema[c].dataType).alias(c)
        if c == column else target[c]
        for c in target.columns])
