"""Reading from and writing to relational databases through Spark's JDBC source.

Reads wrap the source query as a ``dbtable`` subquery (Spark's ``query`` option
refuses a partition column) and split it into key ranges read in parallel, with
declared column types. Writes go out in batches from every task; an overwrite
truncates the table instead of dropping it, so its definition and grants stay.
No driver-side loop touches the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

DEFAULT_BATCH_ROWS = 5000


def jdbc_query_scan(spark: SparkSession, url: str, query: str, schema: StructType | str,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 1,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read the result of ``query`` over JDBC, in parallel key ranges.

    ``query`` is wrapped as a ``dbtable`` subquery because Spark's ``query``
    option refuses a partition column. Declared types are applied through
    ``customSchema`` so that codes and decimals keep their declared form.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    custom = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in schema.fields)
    reader = (spark.read.format("jdbc")
              .option("url", url)
              .option("dbtable", f"({query}) source_query")
              .option("customSchema", custom)
              .options(**(properties or {})))
    if partition_column and partitions > 1 and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower))
                  .option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load().select([f.name for f in schema.fields])


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None, batch_rows: int = DEFAULT_BATCH_ROWS,
               isolation: str = "READ_COMMITTED", partitions: int | None = None) -> None:
    """Append to, or truncate and reload, a database table from every task.

    ``partitions`` caps the number of concurrent connections when set.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be append or overwrite")
    writer = (df.write.format("jdbc").mode(mode)
              .option("url", url)
              .option("dbtable", table)
              .option("batchsize", str(batch_rows))
              .option("isolationLevel", isolation)
              .options(**(properties or {})))
    if partitions:
        writer = writer.option("numPartitions", str(partitions))
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.save()
