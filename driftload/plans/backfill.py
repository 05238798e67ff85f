"""Season backfills: season by season (create, then stage and evolve), or in one pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.stamp import run_timestamp
from ..operators.conform import conform, union_schema
from ..operators.schema import check_case_collisions, fold_schemas, folded_struct
from ..sinks.tables import SeasonFiles, TableStore, season_label
from .errors import LoadError
from .refresh import prepare_batch


def append_season(
    store: TableStore,
    table: str,
    batch: DataFrame,
    stage: bool = True,
    season: int | None = None,
    first_seasons: Mapping[str, int] | None = None,
    run_ts: datetime | None = None,
) -> int:
    """Append one prepared batch to an existing table, evolving its schema.

    The batch is written once, apart from the table's data, and becomes part of
    the table when it is complete.  With ``stage`` the staging table shows it
    afterwards.  ``season`` says the batch holds only that season.
    ``first_seasons`` names the season that brought each column.  Returns rows
    appended.
    """
    store.append_evolving(table, batch, season, first_seasons, run_ts)
    if stage and run_ts:
        seasons = [season] if season is not None else [s for s in store.appended_seasons[table] if s is not None]
        store.show_staged(table, batch.columns, seasons, run_ts)
    return store.appended_rows[table]


def backfill_seasons(
    store: TableStore,
    table: str,
    batches: Iterable[tuple[int, DataFrame]],
    run_ts: datetime | None = None,
    season_col: str = "season",
    downcast: bool = False,
    stage: bool = True,
    dataset: str | None = None,
    single_season: bool = False,
) -> dict[int, int]:
    """Load season batches in ascending order, each committed on its own.

    The first batch creates the table (even when empty); each later one is
    staged, its new columns are added as nullable, and its rows are
    appended by name.  A failure raises :class:`LoadError` naming the
    dataset and season; seasons committed before it stay.  With
    ``single_season`` each key is the season every row of its batch
    belongs to (as season scans guarantee), and appends write that one
    partition directly.  Returns rows written per season.
    """
    run_ts = run_timestamp(run_ts)
    written: dict[int, int] = {}
    for season, df in sorted(batches, key=lambda b: b[0]):
        try:
            batch = prepare_batch(df, run_ts, downcast)
            brought, only = dict.fromkeys(batch.columns, season), season if single_season else None
            if not store.exists(table):
                written[season] = store.create_seasonal(table, batch, season_col, brought, run_ts, only)
            else:
                written[season] = append_season(store, table, batch, stage, only, brought, run_ts)
        except Exception as exc:
            raise LoadError(dataset or table, season, exc) from exc
    return written


@dataclass(frozen=True)
class SplitSeasons:
    """A season range written once and not yet part of its table."""

    table: str
    season_col: str
    schema: T.StructType
    files: SeasonFiles


def split_seasons(
    store: TableStore, table: str, rows: DataFrame, run_ts: datetime, season_col: str = "season", downcast: bool = False
) -> SplitSeasons:
    """Write the rows of many seasons in one pass over their source, each season to its own folder.

    The table does not change until :func:`publish_seasons`.
    """
    batch = prepare_batch(rows, run_ts, downcast)
    if store.exists(table):
        store.validate(table, batch.schema)
        shaped = conform(batch, store.evolved_schema(table, batch.schema), store.case_sensitive)
    else:
        check_case_collisions(batch.schema)
        shaped = conform(batch, union_schema([batch.schema], store.case_sensitive), store.case_sensitive)
    return SplitSeasons(table, season_col, batch.schema, store.write_seasons(table, shaped, season_col))


def publish_seasons(store: TableStore, split: SplitSeasons, seasons: Iterable[int], run_ts: datetime) -> dict[int, int]:
    """Make written seasons part of the table in ascending order, each committed on its own.

    The first one creates the table if it is absent.  No season is read or
    written again.  Returns rows per season.
    """
    table, written, staged = split.table, {}, []
    for season in sorted(seasons):
        brought = dict.fromkeys(split.schema.names, season)
        if not written and not store.exists(table):
            store.define_seasonal(table, union_schema([split.schema], store.case_sensitive), split.season_col, brought)
        else:
            if not staged:
                store.add_columns(table, split.schema, brought)
            staged = [season]
        store.publish(table, split.files, [season], run_ts)
        written[season] = split.files.rows.get(season_label(season), 0)
    if staged:
        store.show_staged(table, split.schema.names, staged, run_ts)
    return written


def fold_batches(
    batches: Sequence[tuple[int, DataFrame]], case_sensitive: bool = False
) -> tuple[DataFrame, dict[str, int]]:
    """Conform season batches to their folded schema and union them.

    The folded schema is what a season-by-season load would leave: columns
    in order of first appearance, each with the first type it had.  Also
    returns the season that brought each column.
    """
    ordered = sorted(batches, key=lambda b: b[0])
    folded = fold_schemas([(s, df.schema) for s, df in ordered], case_sensitive)
    rows = reduce(DataFrame.union, [conform(df, folded_struct(folded), case_sensitive) for _, df in ordered])
    return rows, {c.name: c.first_season for c in folded}


def backfill_one_pass(
    store: TableStore,
    table: str,
    batches: Sequence[tuple[int, DataFrame]] | DataFrame,
    run_ts: datetime | None = None,
    season_col: str = "season",
    downcast: bool = False,
    dataset: str | None = None,
) -> int:
    """Load a whole season range in one write, with the same table as the
    season-by-season backfill.

    ``batches`` is a list of ``(season, DataFrame)`` whose schemas may drift,
    or one DataFrame covering the range.  Schemas are folded on the driver;
    the rows go through one scan-project-write job with no shuffle.  The
    range commits as a unit.  Returns rows written.
    """
    run_ts = run_timestamp(run_ts)
    try:
        if isinstance(batches, DataFrame):
            rows, brought = prepare_batch(batches, run_ts, downcast), None
        else:
            if not batches:
                return 0
            prepared = [(s, prepare_batch(df, run_ts, downcast)) for s, df in batches]
            rows, brought = fold_batches(prepared, store.case_sensitive)
        if not store.exists(table):
            return store.create_seasonal(table, rows, season_col, brought, run_ts)
        store.append_evolving(table, rows, None, brought, run_ts)
        return store.appended_rows[table]
    except Exception as exc:
        raise LoadError(dataset or table, None, exc) from exc
