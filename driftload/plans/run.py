"""A load run: walk the catalog and load each picked dataset under one stamp."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions.stamp import run_timestamp
from ..sinks.tables import Namespace, TableStore
from ..sources.catalog import select_datasets, warn_unapplied
from ..sources.scans import season_batches, snapshot
from ..sources.spec import DEFAULT_YEARS, DatasetSpec
from .backfill import backfill_seasons, publish_seasons, split_seasons
from .errors import LoadError
from .journal import RunJournal
from .refresh import full_refresh, prepare_batch

#: Datasets that a run reads and writes at the same time.
PARALLEL_DATASETS = 4

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_key", T.StringType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("n_seasons", T.IntegerType(), False),
        T.StructField("n_rows", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)


@dataclass(frozen=True)
class DatasetLoad:
    """What a run wrote for one dataset."""

    spec: DatasetSpec
    rows_by_season: dict[int, int]
    rows: int

    @property
    def n_seasons(self) -> int:
        return sum(1 for n in self.rows_by_season.values() if n > 0)


@dataclass(frozen=True)
class RunResult:
    namespace: Namespace
    run_ts: datetime
    loads: list[DatasetLoad]

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per dataset loaded: key, table, mode, seasons with rows, rows written, stamp."""
        rows = [
            (l.spec.key, l.spec.table, l.spec.mode, l.n_seasons if l.spec.seasonal else 0, l.rows, self.run_ts)
            for l in self.loads
        ]
        return spark.createDataFrame(rows, REPORT_SCHEMA)


def load(
    spark: SparkSession,
    specs: Sequence[DatasetSpec],
    namespace: Namespace | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    pick: str = "all",
    exclude: Iterable[str] = (),
    run_ts: datetime | None = None,
    stage: bool = True,
    store=None,
    resume: bool = False,
    parallel: int = PARALLEL_DATASETS,
) -> RunResult:
    """Load the picked datasets in catalog order under one run stamp.

    Seasonal datasets are backfilled season by season over ``[beg, end)``;
    snapshots are fully refreshed whatever the years.  Unknown picks or
    exclusions fail before anything loads.  The first failing dataset stops
    the run with an error naming it (and its season); tables loaded before
    it stay committed and those after it stay as they were.  Target and staging
    namespaces are created if absent, and tables that an earlier session left in
    their storage are found again, so a later run appends to them.

    Up to ``parallel`` datasets are read and written at once, each in one pass
    over its source.  Nothing of that shows until the datasets before it in the
    catalog are in place: then its seasons are published one by one.

    With ``resume`` a run that follows one that broke off, with the same
    datasets and years, loads only what that one did not finish.

    ``store`` sends the run elsewhere, such as a
    :class:`~driftload.sinks.jdbc.JdbcStore` for a relational database;
    there datasets load one after another, each season written once, straight
    from the source.
    """
    chosen = select_datasets(specs, pick, exclude)
    stamp = run_timestamp(run_ts)
    for spec in chosen:
        warn_unapplied(spec)
    if store is not None and not isinstance(store, TableStore):
        store.ensure_namespaces()
        loads = [_load_in_steps(store, spec, range(*years), stamp, False) for spec in chosen]
        return RunResult(namespace, stamp, loads)
    store = store or TableStore(spark, namespace or Namespace())
    store.ensure_namespaces()
    store.reopen()
    journal = RunJournal(store)
    stamps = journal.broken_off(chosen, years) if resume else []
    left = {spec.key: journal.left_to_load(spec, years, stamps) for spec in chosen}
    todo = [spec for spec in chosen if left[spec.key] is not None]
    journal.begin(chosen, years, stamp, stamps)
    loads = list(_load_at_once(store, todo, left, stamp, stage, parallel))
    journal.end()
    return RunResult(store.ns, stamp, loads)


def _load_in_steps(store, spec: DatasetSpec, seasons: Sequence[int], stamp: datetime, stage: bool) -> DatasetLoad:
    """Load one dataset by itself, a season at a time."""
    if not spec.seasonal:
        return DatasetLoad(spec, {}, full_refresh(store, spec.table, snapshot(store.spark, spec), stamp, spec.downcast, spec.key))
    years = (min(seasons), max(seasons) + 1) if seasons else (0, 0)
    batches = ((season, batch) for season, batch in season_batches(store.spark, spec, years) if season in seasons)
    counts = backfill_seasons(
        store, spec.table, batches, stamp, spec.season_name, spec.downcast, stage, spec.key, single_season=True
    )
    return DatasetLoad(spec, counts, sum(counts.values()))


def _write_ahead(store: TableStore, spec: DatasetSpec, seasons: Sequence[int], stamp: datetime):
    """Write a dataset's rows where no table shows them yet; None for one that must load in steps."""
    if not spec.seasonal:
        return store.write_snapshot(spec.table, prepare_batch(snapshot(store.spark, spec), stamp, spec.downcast))
    if spec.by_season or not seasons:
        return None
    rows = spec.read_seasons(store.spark, min(seasons), max(seasons) + 1)
    return split_seasons(store, spec.table, rows, stamp, spec.season_name, spec.downcast)


def _load_at_once(
    store: TableStore, specs: list[DatasetSpec], left: dict[str, list[int]], stamp: datetime, stage: bool, parallel: int
) -> Iterator[DatasetLoad]:
    """Write several datasets at a time and publish them in order; a failure leaves later ones unpublished."""
    with ThreadPoolExecutor(max(parallel, 1)) as pool:
        # Datasets that share a table see each other's rows, so they cannot be written ahead.
        tables = Counter(spec.table for spec in specs)
        ahead = {
            spec.key: pool.submit(inheritable_thread_target(store.spark)(_write_ahead), store, spec, left[spec.key], stamp)
            for spec in specs
            if tables[spec.table] == 1
        }
        try:
            for spec in specs:
                seasons, future = left[spec.key], ahead.pop(spec.key, None)
                try:
                    written = future and future.result()
                except Exception as exc:
                    if not spec.seasonal:
                        raise LoadError(spec.key, None, exc) from exc
                    written = None  # Season by season, those before the faulty one still load, and the error names it.
                if written is None:
                    yield _load_in_steps(store, spec, seasons, stamp, stage)
                elif spec.seasonal:
                    counts = publish_seasons(store, written, seasons, stamp)
                    yield DatasetLoad(spec, counts, sum(counts.values()))
                else:
                    path, schema, rows = written
                    store.publish_snapshot(spec.table, path, schema, stamp)
                    yield DatasetLoad(spec, {}, rows)
        finally:
            for future in ahead.values():
                future.cancel()
            for future in ahead.values():
                if not future.cancelled() and not future.exception() and future.result():
                    written = future.result()
                    store.files.remove(written[0]) if isinstance(written, tuple) else store.discard(written.files)
