"""Streaming ingest: stamp rows as they arrive and append them to a season-partitioned table.

The table is the same kind that season loads write, so bulk loads and streams
can take turns.  With the rows of an increment the table's record notes the
stream and the increment's number, in one step.  An increment that Spark hands
over again after a stop is therefore known and left out: each lands exactly once.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ..functions.stamp import run_timestamp
from ..operators.conform import union_schema
from ..plans.refresh import prepare_batch
from ..sinks.tables import TableStore


def checkpoint_path(store: TableStore, table: str, purpose: str) -> str:
    """Checkpoint folder of a stream writing ``table``, kept beside the namespace's tables."""
    return f"{store.database_path(store.ns.name)}/_streams/{table}/{purpose}"


def stream_append(
    stream: DataFrame,
    store: TableStore,
    table: str,
    run_ts: datetime | None = None,
    season_col: str = "season",
    downcast: bool = False,
    available_now: bool = True,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Start a stream that normalises, stamps and appends ``stream`` into ``table``, which is created if absent.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs until stopped.
    """
    store.ensure_namespaces(staging=False)
    run_ts, checkpoint = run_timestamp(run_ts), checkpoint or checkpoint_path(store, table, "append")
    if not store.exists(table):
        columns = union_schema([prepare_batch(stream, run_ts, downcast).schema], store.case_sensitive)
        store.define_seasonal(table, columns, season_col)

    def append(batch: DataFrame, number: int) -> None:
        # The stream's own name, which Spark keeps with its checkpoint.
        name = json.loads(store.files.read(f"{checkpoint}/metadata"))["id"]
        if number > store.record(table).get("streams", {}).get(name, -1):
            store.append_evolving(table, prepare_batch(batch, run_ts, downcast), stamp=run_ts, progress=(name, number))

    writer = stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def source_stream(spark, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``path`` read as a stream.

    ``path`` is a folder or a glob; a single file is named as a glob such as
    ``/data/{plays.parquet}``, since a stream source lists folders.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
