"""Source tables, read with their declared schemas.

A source is a folder holding one dataset per table, named ``<table>.parquet``
(a single file or a folder of part files).  Each table is read lazily, checked
against its declared schema and cast to it, so every job sees the same names
and types whatever wrote the files.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.schema import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or holds it in an unreadable type."""


def _readable_as(actual: T.DataType, declared: T.DataType) -> bool:
    if actual == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType):
        return isinstance(actual, integral)
    if isinstance(declared, T.IntegerType):
        return isinstance(actual, (T.ByteType, T.ShortType))
    if isinstance(declared, T.TimestampNTZType):
        return isinstance(actual, (T.DateType, T.TimestampNTZType))
    if isinstance(declared, T.DecimalType):
        if isinstance(actual, T.DecimalType):
            whole = declared.precision - declared.scale
            return actual.scale <= declared.scale and actual.precision - actual.scale <= whole
        return isinstance(actual, integral)
    if isinstance(declared, T.StringType):
        return isinstance(actual, T.StringType)
    return False


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their types.

    Raises ``SchemaMismatch`` naming the table and column when a column is
    missing or cannot be read as its declared type.
    """
    declared = SCHEMAS[table]
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"table {table}: column {field.name} is missing")
        if not _readable_as(actual[field.name], field.dataType):
            raise SchemaMismatch(
                f"table {table}: column {field.name} has type "
                f"{actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
        c = F.col(field.name)
        if actual[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(source: str, table: str) -> str:
    return os.path.join(source, f"{table}.parquet")


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read one source table from the folder ``source`` with its declared schema."""
    return conform(spark.read.parquet(table_path(source, table)), table)


class Tables:
    """The eight source tables, read on first use.

    Build it from a folder (``Tables(spark, source=path)``) or from frames
    already in hand (``Tables(spark, frames={...})``), which are conformed to
    the declared schemas as well.
    """

    def __init__(self, spark: SparkSession, source: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.source = source
        #: Change feeds that are reduced to current versions already.
        self.current: frozenset[str] = frozenset()
        self._frames: dict[str, DataFrame] = {}
        for name, df in (frames or {}).items():
            self._frames[name] = conform(df, name)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise KeyError(table)
        if table not in self._frames:
            if self.source is None:
                raise KeyError(f"table {table} was not supplied")
            self._frames[table] = read_table(self.spark, self.source, table)
        return self._frames[table]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced, e.g. by a maintained current table."""
        out = Tables(self.spark, self.source)
        out._frames = dict(self._frames)
        out.current = self.current - set(frames)
        for name, df in frames.items():
            out._frames[name] = conform(df, name)
        return out

    def with_current(self, **frames: DataFrame) -> "Tables":
        """As :meth:`with_frames`, for change feeds that hold the current version of each reservation only."""
        out = self.with_frames(**frames)
        out.current |= set(frames)
        return out

    room_type = property(lambda self: self["room_type"])
    room = property(lambda self: self["room"])
    venue = property(lambda self: self["venue"])
    guest_details = property(lambda self: self["guest_details"])
    room_reservation = property(lambda self: self["room_reservation"])
    venue_reservation = property(lambda self: self["venue_reservation"])
    receipt = property(lambda self: self["receipt"])
    report_request = property(lambda self: self["report_request"])


def load_tables(spark: SparkSession, source: str | Tables | Mapping[str, DataFrame]) -> Tables:
    """Tables read lazily from the folder ``source``, or those handed over: a ``Tables`` or frames by table name."""
    if isinstance(source, Tables):
        return source
    return Tables(spark, source=source) if isinstance(source, str) else Tables(spark, frames=source)


def source_table_report(tables: Tables, names=TABLE_NAMES) -> DataFrame:
    """Per table: rows read, distinct non-null keys and null keys.

    The key is each table's first declared column.  Reading all tables also
    validates their schemas, so a bad table fails here with its name and
    column.  Each count is one partial-plus-final aggregate per table.
    """
    parts = []
    for name in names:
        df = tables[name]
        key = SCHEMAS[name].fields[0].name
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key)).alias("distinct_ids"),
            F.count_if(F.col(key).isNull()).alias("null_ids"),
        ).select(F.lit(name).alias("table_name"), "rows", "distinct_ids", "null_ids"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
