"""A persistent current table keyed by id, merged batch by batch.

Batches are appended as Parquet, partitioned into a fixed number of hash
buckets of the key, and readers reduce the rows of a key to its latest version
(``max(struct(version, ...))``).  A batch writes no more than its own rows and
never replaces stored files, so a job that stops halfway loses nothing.
``compact_to`` writes the current rows to a new table when the log has grown.

Merging is idempotent: a row never hides a stored row with a later version,
and equal versions are identical rows, so replaying a batch after a failure,
applying batches out of order or receiving late rows gives the same table.
Derived tables (per-bucket aggregates) are recomputed from the buckets that a
batch touches, so they are idempotent too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.operators.current import latest_versions
from staysight.session import checkpoint_root

BUCKET = "bucket"


def bucket_of(key: str, buckets: int):
    """Stable bucket number of a key: ``pmod(xxhash64(key), buckets)``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


class CurrentTable:
    """Latest version per key of a change feed, stored under ``path``.

    ``version`` names the column that orders versions; ``None`` means rows
    with the same key are identical (an append-only feed with replays).
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 version: str | None = "updated_at", buckets: int = 16):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.key, self.version, self.buckets = key, version, buckets
        checkpoint_root(spark)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + [T.StructField(BUCKET, T.IntegerType())])

    def read(self) -> DataFrame:
        """The current table (empty with its schema before the first merge)."""
        return self._latest(self._log(None))

    def _log(self, buckets: Sequence[int] | None) -> DataFrame:
        try:
            df = self.spark.read.schema(self._stored_schema()).parquet(self.path)
        except Exception as err:  # the folder does not exist before the first merge
            if "PATH_NOT_FOUND" not in str(err):
                raise
            df = self.spark.createDataFrame([], self._stored_schema())
        if buckets is not None:
            df = df.where(F.col(BUCKET).isin(list(buckets)))
        return df

    def _latest(self, df: DataFrame) -> DataFrame:
        cols = [f.name for f in self.schema.fields]
        if self.version is None:
            packed = F.max(F.struct(*[F.col(c) for c in cols if c != self.key]))
            out = df.groupBy(self.key).agg(packed.alias("_v"))
            return out.select(*[F.col(self.key) if c == self.key else F.col("_v")[c].alias(c) for c in cols])
        return latest_versions(df.select(*cols), self.key, cols, self.version)

    def merge(self, batch: DataFrame,
              derived: Sequence[Callable[[DataFrame, Sequence[int]], None]] = ()) -> None:
        """Add ``batch`` to the table.

        Each callable in ``derived`` receives the current rows of the touched
        buckets (with their ``bucket`` column) and the bucket numbers, to
        rewrite per-bucket tables derived from them.
        """
        incoming = self._bucketed(self._latest(batch))
        incoming.write.mode("append").partitionBy(BUCKET).parquet(self.path)
        if not derived:
            return
        touched = sorted(r[0] for r in incoming.select(BUCKET).distinct().collect())
        if touched:
            merged = self._bucketed(self._latest(self._log(touched)))
            for rewrite in derived:
                rewrite(merged, touched)

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(BUCKET, bucket_of(self.key, self.buckets))

    def compact_to(self, path: str) -> CurrentTable:
        """Write the current rows, without superseded versions, as a new table at ``path`` and return it."""
        self._bucketed(self.read()).write.partitionBy(BUCKET).parquet(path)
        return CurrentTable(self.spark, path, self.schema, self.key, self.version, self.buckets)


def rewrite_bucket_table(df: DataFrame, path: str, touched: Sequence[int]) -> None:
    """Replace the touched buckets of a derived per-bucket table at ``path``.

    Buckets that end up without rows still get a file, so stale rows of an
    earlier state cannot survive.
    """
    spark = df.sparkSession
    present = df.checkpoint(eager=True)
    (present.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(BUCKET).parquet(path))
    have = {r[0] for r in present.select(BUCKET).distinct().collect()}
    empty = spark.createDataFrame([], present.drop(BUCKET).schema)
    for b in touched:
        if b not in have:
            empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BUCKET}={b}")


def read_bucket_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a derived per-bucket table (empty before its first write)."""
    full = T.StructType(list(schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], full)
