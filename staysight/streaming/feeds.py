"""Structured Streaming sources and runners for the change feeds.

A feed is a folder of Parquet files (or a single file) read with its
declared schema; each run takes all files that are new.  Each micro-batch is handed to a ``foreachBatch`` function that
merges it into keyed current tables; the query's checkpoint records which
files were committed, and the merges are idempotent, so a restart replays
at most the last uncommitted batch without double counting.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def read_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if _is_file(spark, path):
        parent, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now through ``handle`` and stop.

    Rerunning with the same ``checkpoint`` continues after the last committed
    batch, so new files are processed and old ones are not processed again.
    """
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_aggregate_to_end(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Run a streaming aggregate in complete mode, keeping its latest full result at ``path``.

    The aggregate's state lives in the checkpoint's state store; each batch
    overwrites the result table, whose size is that of the aggregate.
    """
    def write(df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(path)

    query = (stream.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
