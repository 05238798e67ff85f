"""Maintain the latest version of every key from a stream of rows.

The target table itself is the state.  Each micro-batch is first reduced to
its latest row per key (an aggregate that combines map-side), then merged
into the season-partitioned table with a keyed upsert that rewrites only
the seasons the micro-batch touches.  No streaming state store is kept, so
nothing grows with the number of keys beyond the table, and there is no
watermark: a correction arriving any time later still replaces its key,
and no row is dropped as late.  The merge keeps the later version and is
idempotent, so a micro-batch replayed after a failure leaves the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..operators.latest import latest_by_key
from ..plans.upsert import upsert_by_key
from ..sinks.tables import TableStore
from .append import checkpoint_path


def merge_latest(
    batch: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    order_by: str,
    season_col: str = "season",
) -> list[int]:
    """Merge one batch of row versions into ``table``; returns the seasons rewritten."""
    return upsert_by_key(store, table, latest_by_key(batch, keys, order_by), keys, order_by, season_col)


def stream_latest(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    order_by: str,
    season_col: str = "season",
    available_now: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps ``table`` at the latest version of each key."""
    store.ensure_namespaces()

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch, store, table, keys, order_by, season_col)

    writer = stream.writeStream.foreachBatch(merge).option(
        "checkpointLocation", checkpoint or checkpoint_path(store, table, "latest")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_latest_counted(
    stream: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    order_by: str,
    count_as: str = "n_versions",
    season_col: str = "season",
    available_now: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a stream that keeps each key's latest version and the number of versions that arrived.

    A count cannot be merged again without counting twice, so here Spark's
    state store holds the running row and count of every key, with no
    watermark: no version is too late.  A micro-batch writes the totals of the
    keys it touched, and the table keeps the row with the higher total, so a
    replayed micro-batch leaves the same table.  The state grows with the
    number of keys; with many, set ``spark.sql.streaming.stateStore.providerClass``
    to the RocksDB provider, which keeps it on disk.
    """
    store.ensure_namespaces()

    def merge(totals: DataFrame, batch_id: int) -> None:
        upsert_by_key(store, table, totals, keys, count_as, season_col)

    writer = (
        latest_by_key(stream, keys, order_by, count_as)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint or checkpoint_path(store, table, "latest"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
