"""An idempotent change log for streaming results.

Each micro-batch writes the rows it changed into its own folder
``<path>/batch_id=<n>``, overwriting that folder, so a batch replayed after a
restart replaces its own output instead of doubling it.  The current table is
the latest logged row per key.  Only the changed rows are written per batch, so
the cost of a batch follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def write_batch(batch: DataFrame, batch_id: int, path: str, partition_by: Sequence[str] = ()) -> None:
    writer = batch.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch_id={batch_id}")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All logged rows with their ``batch_id``; empty (with ``schema``) before the first batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))
    return spark.read.schema(StructType([*schema, StructField("batch_id", IntegerType())])).parquet(path)


def current(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """The latest logged row of each key."""
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = read_log(spark, path, schema).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def run_available(queries) -> None:
    """Waits for ``availableNow`` queries to finish and re-raises the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()
