"""Current versions of change-feed tables.

The reservation tables are change feeds: one row per version of a
reservation, in arrival order, with late and repeated rows.  A reservation
counts once, as its row with the latest ``updated_at``; rows tied on key and
``updated_at`` are identical copies.

``latest_versions`` keeps that row with one aggregate on the key.  When the
carried columns are all fixed-width (ids and timestamps) it uses ``max_by``
per column, which runs as a hash aggregate with map-side partial
aggregation; otherwise it takes the maximum of ``struct(updated_at, ...)``,
which Spark runs as a sort aggregate.  Either way the key is a reservation
id, which cannot be skewed the way a guest or a room can.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staysight.session import checkpoint_root

ROOM_KEY = "room_reservation_id"
VENUE_KEY = "venue_reservation_id"


def latest_versions(df: DataFrame, key: str, columns: Sequence[str] | None = None,
                    version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``columns`` limits the columns carried (key and version always are), so
    that scans read only what the caller needs.  Output columns follow the
    input's order.
    """
    wanted = list(columns) if columns is not None else list(df.columns)
    others = [c for c in df.columns if c in wanted and c not in (key, version)]
    order = [c for c in df.columns if c == key or c == version or c in others]
    fixed = (T.LongType, T.IntegerType, T.TimestampNTZType, T.TimestampType, T.DateType, T.DoubleType)
    types = {f.name: f.dataType for f in df.schema.fields}
    if all(isinstance(types[c], fixed) for c in others):
        aggs = [F.max(version).alias(version)] + [F.max_by(c, version).alias(c) for c in others]
        return df.groupBy(key).agg(*aggs).select(*order)
    packed = F.max(F.struct(F.col(version).alias(version), *[F.col(c) for c in others]))
    out = df.groupBy(key).agg(packed.alias("_latest"))
    return out.select(*[F.col(key) if c == key else F.col("_latest")[c].alias(c) for c in order])


def _current(tables, table: str, key: str, columns: Sequence[str] | None) -> DataFrame:
    feed = tables[table]
    if table not in tables.current:
        return latest_versions(feed, key, columns)
    wanted = feed.columns if columns is None else [key, "updated_at", *columns]
    return feed.select(*[c for c in feed.columns if c in wanted])


def current_room_reservations(tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every room reservation."""
    return _current(tables, "room_reservation", ROOM_KEY, columns)


def current_venue_reservations(tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every venue reservation."""
    return _current(tables, "venue_reservation", VENUE_KEY, columns)


def with_current_reservations(tables):
    """The tables with both feeds reduced to current versions, written once for all that a job computes from them."""
    checkpoint_root(tables.spark)
    return tables.with_current(room_reservation=latest_versions(tables.room_reservation, ROOM_KEY).checkpoint(),
                               venue_reservation=latest_versions(tables.venue_reservation, VENUE_KEY).checkpoint())
