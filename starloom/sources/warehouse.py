"""Versioned warehouse tables: replace a table only once the new data is complete.

A table is a folder; every full refresh writes a new version sub-folder next to
the old ones. A version becomes current only when Spark's job commit has
written its ``_SUCCESS`` marker, so a failed or half-written refresh is never
seen and the previous version stays in place. Old versions are left for the
operator's retention policy: this module never deletes anything.

Appends add new part files to the current version without rewriting it.
Row counts are taken from the write itself through an ``Observation``.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.delimited import read_delimited, write_delimited

VERSION_PREFIX = "v"


@dataclass
class LoadReport:
    """What one load did: table, rows written and wall time."""

    table_name: str
    rows_loaded: int
    seconds: float
    location: str


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Version folders of a table whose write has committed, oldest first."""
    fs, _ = _fs(spark, table_path)
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{table_path.rstrip('/')}/{VERSION_PREFIX}*/_SUCCESS")
    statuses = fs.globStatus(pattern) or []
    names = sorted(s.getPath().getParent().getName() for s in statuses)
    return [f"{table_path.rstrip('/')}/{n}" for n in names]


def current_version(spark: SparkSession, table_path: str) -> str | None:
    """The newest committed version folder of a table, or None for a new table."""
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def _new_version_name() -> str:
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def observed_write(df: DataFrame, write, table_name: str, location: str) -> LoadReport:
    """Run ``write(observed_df)`` and report the rows that went through it.

    The count is gathered by the write job itself; no second pass over the
    data is made. Any failure of the write propagates to the caller.
    """
    obs = Observation(f"load_{table_name}_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    started = time.monotonic()
    write(observed)
    rows = obs.get.get("rows", 0)
    return LoadReport(table_name, int(rows), time.monotonic() - started, location)


class TableStore:
    """Tables kept as versioned folders under one root, in one file format.

    ``fmt="delimited"`` stores the pipe-separated exchange text (the warehouse
    staging format); ``fmt="parquet"`` stores Parquet for synced copies.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        if fmt not in ("parquet", "delimited"):
            raise ValueError(fmt)
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _write(self, df: DataFrame, path: str, mode: str) -> None:
        if self.fmt == "delimited":
            write_delimited(df, path, mode=mode)
        else:
            df.write.mode(mode).parquet(path)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if self.fmt == "delimited":
            return read_delimited(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def exists(self, name: str) -> bool:
        return current_version(self.spark, self.table_path(name)) is not None

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """The current rows of a table (empty when the table has no version)."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        version = current_version(self.spark, self.table_path(name))
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self._read(version, schema)

    def replace(self, name: str, df: DataFrame) -> LoadReport:
        """Write ``df`` as a new version; it becomes current only when complete."""
        location = f"{self.table_path(name)}/{_new_version_name()}"
        return observed_write(df, lambda d: self._write(d, location, "errorifexists"),
                              name, location)

    def append(self, name: str, df: DataFrame) -> LoadReport:
        """Add rows to the current version as new files; existing files stay."""
        version = current_version(self.spark, self.table_path(name))
        if version is None:
            return self.replace(name, df)
        return observed_write(df, lambda d: self._write(d, version, "append"), name, version)


class MonthPartitionedTable:
    """A Parquet table whose rows are grouped by month, each month replaceable alone.

    Layout: ``<path>/v<stamp>/__month=<yyyyMM>/part-*.parquet``. One write job
    makes one version folder holding only the months it wrote; the folder
    counts once its ``_SUCCESS`` marker exists. For each month the newest
    committed version holding it is current, so replacing a month costs a
    write of that month alone and never reads or rewrites the others. Rows
    whose month is unknown live in their own group. Nothing is deleted.

    ``month_of(df)`` gives the ``yyyyMM`` integer of each row.
    """

    MONTH = "__month"

    def __init__(self, spark: SparkSession, path: str, month_of):
        self.spark = spark
        self.path = path.rstrip("/")
        self.month_of = month_of

    def _current_month_dirs(self) -> dict[str, str]:
        """Each month's folder in the newest committed version holding it.

        Two listings however many versions exist: the committed markers and
        the month folders of every version.
        """
        fs, _ = _fs(self.spark, self.path)
        jvm = self.spark.sparkContext._jvm
        committed = {v.rsplit("/", 1)[-1] for v in committed_versions(self.spark, self.path)}
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{VERSION_PREFIX}*/{self.MONTH}=*")
        found = []
        for status in fs.globStatus(pattern) or []:
            version = status.getPath().getParent().getName()
            if status.isDirectory() and version in committed:
                found.append((version, status.getPath().getName()))
        current: dict[str, str] = {}
        for version, month in sorted(found):
            current[month] = f"{self.path}/{version}/{month}"
        return current

    def months(self) -> list[str]:
        """Month groups that currently exist (``__month=<yyyyMM>`` names)."""
        return sorted(self._current_month_dirs())

    def read(self, schema: StructType | str, months: list[int] | None = None) -> DataFrame:
        """Current rows of every month, or of the months given."""
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        wanted = None if months is None else {f"{self.MONTH}={m}" for m in months}
        paths = [path for month, path in self._current_month_dirs().items() if wanted is None or month in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write(self, df: DataFrame, months: list[int] | None = None, name: str = "table") -> LoadReport:
        """Make ``df``'s rows the new content of their months, in one job.

        With ``months`` given, only rows of those months are written, and each
        listed month is replaced even when ``df`` has no row for it (it then
        becomes empty). Without it, every month present in ``df`` is replaced.
        """
        version = f"{self.path}/{_new_version_name()}"
        # rows of a month meet in few tasks, each of a fair size, so a month gets few files
        staged = df.withColumn(self.MONTH, self.month_of(df)).hint("rebalance", self.MONTH)
        if months is not None:
            staged = staged.where(F.col(self.MONTH).isin(list(months)))
            fs, _ = _fs(self.spark, version)
            jvm = self.spark.sparkContext._jvm
            for m in months:
                fs.mkdirs(jvm.org.apache.hadoop.fs.Path(f"{version}/{self.MONTH}={m}"))
        return observed_write(
            staged, lambda d: d.write.mode("append").partitionBy(self.MONTH).parquet(version), name, version)
