"""Keyed merges into a season-partitioned table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import fold, quote
from ..operators.conform import conform
from ..operators.latest import latest_by_key, upsert_latest
from ..sinks.tables import TableStore


def touched_seasons(batch: DataFrame, season_col: str) -> list[int | None]:
    """Distinct seasons of a batch (a handful of values, never rows); None, if present, comes last."""
    seasons = [r[0] for r in batch.select(F.col(quote(season_col))).distinct().collect()]
    return sorted(seasons, key=lambda s: (s is None, s or 0))


def upsert_by_key(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: str,
    season_col: str = "season",
) -> list[int | None]:
    """Merge ``batch`` into ``table`` so each key keeps its latest version.

    A batch row replaces the stored row of its key when its ``order_by`` is
    later; otherwise nothing changes, so re-applying a batch is harmless.
    The batch is staged first (as ``<table>__batch``), so it is computed once.
    Only the seasons it touches are read and rewritten: those of its rows and,
    unless the season is part of the key, those that store one of its keys, so
    a version may move a key to another season.  Each season changes at once.
    Rows without a season are merged like a season of their own.  A table that is
    absent is created from the batch's latest versions.  Returns the seasons
    rewritten.
    """
    if not store.exists(table):
        store.create_seasonal(table, latest_by_key(batch, keys, order_by), season_col)
        return touched_seasons(store.read(table), season_col)
    store.validate(table, batch.schema)
    store.add_columns(table, batch.schema)
    target_schema = store.schema(table)
    staged = store.stage(f"{table}__batch", conform(batch, target_schema, store.case_sensitive))
    seasons = touched_seasons(staged, season_col)
    if not seasons:
        return []
    seasons, current = _touched(store, table, staged, keys, season_col, seasons)
    merged = upsert_latest(current, conform(staged, current.schema, store.case_sensitive), keys, order_by)
    store.replace_seasons(table, merged, seasons)
    return seasons


def _same_key(one: str, other: str, keys: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{one}.{quote(k)}").eqNullSafe(F.col(f"{other}.{quote(k)}")) for k in keys])


def _touched(
    store: TableStore, table: str, batch: DataFrame, keys: Sequence[str], season_col: str, seasons: list[int | None]
) -> tuple[list[int | None], DataFrame]:
    """``seasons`` and those that store one of the batch's keys, and the stored rows of them all.

    Only the key columns are read to find them, and not even these where the
    season is part of the key.
    """
    season = F.col(quote(season_col))
    if fold(season_col) not in map(fold, keys):
        names = [F.col(quote(k)) for k in keys]
        stored = store.read(table).select(season.alias("__season"), *names).alias("stored")
        changed = batch.select(*names).distinct().alias("changed")
        held = touched_seasons(stored.join(changed, _same_key("stored", "changed", keys), "left_semi"), "__season")
        seasons = sorted({*seasons, *held}, key=lambda s: (s is None, s or 0))
    touched = season.isin([s for s in seasons if s is not None])
    return seasons, store.read(table).where(touched | season.isNull() if None in seasons else touched)


def apply_changes(
    store: TableStore,
    table: str,
    changes: DataFrame,
    keys: Sequence[str],
    deleted: str = "deleted",
    season_col: str = "season",
) -> list[int | None]:
    """Apply a feed of changed and deleted rows to ``table``, one change for each key.

    A change replaces all stored rows of its key, in whatever season they are,
    by the row it brings, or by none where the boolean column ``deleted`` is
    true; a deletion needs no values but the key.  Keys that the table lacks are
    added or, when deleted, ignored.  Applying a feed again leaves the same table.
    Returns the seasons rewritten; each changes at once.
    """
    staged = store.stage(f"{table}__changes", changes)
    is_deleted = F.coalesce(F.col(quote(deleted)), F.lit(False))
    brought = staged.where(~is_deleted).drop(deleted)
    store.validate(table, brought.schema)
    store.add_columns(table, brought.schema)
    seasons, current = _touched(store, table, staged, keys, season_col, touched_seasons(brought, season_col))
    if not seasons:
        return []
    rest = current.alias("stored").join(staged.alias("changed"), _same_key("stored", "changed", keys), "left_anti")
    store.replace_seasons(table, rest.unionByName(conform(brought, current.schema, store.case_sensitive)), seasons)
    return seasons
