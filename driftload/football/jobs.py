"""Jobs over the football source tables and their catalog.

The source folder holds one Parquet file per source table plus
``feed_catalog.parquet``, the catalog the loader walks.  Every job takes
the session and that folder.  Jobs that write take an optional
``target`` namespace; without one, each call loads into a fresh namespace
of its own under the session's shared work folder, so repeated calls never
see each other's tables.  ``run_ts`` fixes the load stamp; by default it
is the time the job starts.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import quote
from ..functions.stamp import run_timestamp, with_load_stamp
from ..functions.storage import downcast_floats as _downcast
from ..operators.latest import dedupe_exact, latest_by_key
from ..operators.profile import approx_column_profile as _approx_profile
from ..operators.profile import column_null_profile as _null_profile
from ..operators.profile import season_row_counts
from ..operators.versions import latest_load_rows as _latest_load_rows
from ..plans.backfill import backfill_one_pass
from ..plans.reconcile import reconcile
from ..plans.run import RunResult, load
from ..sinks.jdbc import JdbcStore, embedded_derby_url
from ..sinks.tables import Namespace, TableStore, reopen_namespace
from ..sources.catalog import catalog_selection_frame, resolve_catalog, specs_from_catalog
from ..sources.scans import season_batches, season_range, snapshot
from ..sources.spec import DEFAULT_YEARS, DatasetSpec, variant_filter
from ..streaming.append import source_stream, stream_append
from ..streaming.latest import stream_latest, stream_latest_counted
from .stats import season_totals

CATALOG = "feed_catalog"

# Catalog keys of the preset datasets and the tables they load.
PLAYS = "play_by_play"
WEEKLY = "player_weekly"
SEASONAL = "player_season"
ROSTER_SEASON = "roster_season"
ROSTER_WEEKLY = "roster_weekly"
SCHEDULES = "game_schedule"
DEPTH_CHARTS = "depth_chart"
TEAMS = "team_info"
PLAYER_IDS = "player_registry"
DRAFT = "draft_history"
INJURIES = "injury_reports"
SNAPS = "snap_share"
QBR_PRO = "qbr_pro"
QBR_COLLEGE = "qbr_college"

PLAY_KEY = ("game_id", "play_id")
INJURY_KEY = ("gsis_id", "season", "week")


def source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table of the folder."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return source(spark, source_dir, CATALOG)


def specs(spark: SparkSession, source_dir: str) -> list[DatasetSpec]:
    """Dataset specs of the folder's catalog, in catalog order."""
    return specs_from_catalog(catalog(spark, source_dir), source_dir)


def spec(spark: SparkSession, source_dir: str, key: str) -> DatasetSpec:
    for s in specs(spark, source_dir):
        if s.key == key:
            return s
    raise KeyError(f"no catalog dataset {key!r}")


def run(
    spark: SparkSession,
    source_dir: str,
    target: Namespace | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    pick: str = "all",
    exclude: Iterable[str] = (),
    run_ts: datetime | None = None,
) -> RunResult:
    """Load the folder's catalog into ``target`` (a fresh namespace by default)."""
    return load(spark, specs(spark, source_dir), target or Namespace.fresh(spark), years, pick, exclude, run_ts)


def run_to_database(
    spark: SparkSession,
    source_dir: str,
    url: str,
    years: tuple[int, int] = DEFAULT_YEARS,
    pick: str = "all",
    exclude: Iterable[str] = (),
    run_ts: datetime | None = None,
    driver: str | None = None,
    schema: str | None = None,
    properties: dict[str, str] | None = None,
) -> tuple[RunResult, JdbcStore]:
    """Load the folder's catalog into a relational database over JDBC.

    The same run as :func:`run`, with each table created, altered and
    appended in the database at ``url``, one transaction per season.  Returns the run and the store, whose
    ``read(table)`` reads a table back.
    """
    store = JdbcStore(spark, url, driver=driver, schema=schema, properties=properties)
    result = load(spark, specs(spark, source_dir), None, years, pick, exclude, run_ts, store=store)
    return result, store


def load_catalog_to_jdbc(
    spark: SparkSession,
    source_dir: str,
    url: str | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load the whole catalog into a database over JDBC and read back what landed.

    ``url`` defaults to a new embedded database in this JVM.  Output: one
    row per loaded table and season (season NULL for snapshot tables) with
    ``n_rows`` and ``n_stamps``, the number of distinct load stamps, read
    back from the database.  Seasons without rows do not appear.
    """
    result, db = run_to_database(spark, source_dir, url or embedded_derby_url(spark), years, run_ts=run_ts)
    parts = []
    for l in result.loads:
        table = db.read(l.spec.table)
        season = F.col(quote(l.spec.season_name)).cast("int") if l.spec.seasonal else F.lit(None).cast("int")
        parts.append(
            table.groupBy(season.alias("season")).agg(
                F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_date_loaded").alias("n_stamps")
            ).select(F.lit(l.spec.table).alias("table_name"), "season", "n_rows", "n_stamps")
        )
    return reduce(DataFrame.unionByName, parts)


def load_one_pass(spark, source_dir, key, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Load one seasonal catalog dataset's whole season range in one write.

    The resulting table equals the season-by-season backfill's (same rows,
    columns and types) without its per-season steps: one scan with the
    range pushed down, one projection and one write partitioned by season.
    Returns the table.
    """
    s = spec(spark, source_dir, key)
    if not s.seasonal:
        raise ValueError(f"dataset {key!r} is a snapshot")
    store = TableStore(spark, target or Namespace.fresh(spark))
    store.ensure_namespaces(staging=False)
    backfill_one_pass(store, s.table, season_range(spark, s, years), run_ts, s.season_name, s.downcast, s.key)
    return store.read(s.table)


def _load_one(spark, source_dir, key, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    result = run(spark, source_dir, target, years, pick=key, run_ts=run_ts)
    return TableStore(spark, result.namespace).read(result.loads[0].spec.table)


# -- catalog -----------------------------------------------------------------


def catalog_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each catalog entry resolved to its source, mode and the options that bind to it."""
    return resolve_catalog(catalog(spark, source_dir))


def catalog_selection(
    spark: SparkSession,
    source_dir: str,
    pick: str = "all",
    exclude: Iterable[str] = ("qbr_college", "snap_share"),
) -> DataFrame:
    """The datasets a run with ``pick`` and ``exclude`` loads (example: all but two)."""
    return catalog_selection_frame(catalog(spark, source_dir), pick, exclude)


# -- scans -------------------------------------------------------------------


def season_range_scan(spark: SparkSession, source_dir: str, years: tuple[int, int] = (2003, 2006)) -> DataFrame:
    """Play-by-play rows of seasons ``[beg, end)``, each season read as its own batch."""
    batches = [df for _, df in season_batches(spark, spec(spark, source_dir, PLAYS), years)]
    return reduce(DataFrame.union, batches)


def snapshot_scan(spark: SparkSession, source_dir: str, years: tuple[int, int] = (2003, 2006)) -> DataFrame:
    """The team descriptions whole; a snapshot ignores the season range."""
    return snapshot(spark, spec(spark, source_dir, TEAMS))


def variant_selection(
    spark: SparkSession,
    source_dir: str,
    level: str | None = "college",
    frequency: str | None = "season",
    positions: str | None = None,
    stat_type: str | None = None,
) -> DataFrame:
    """Rating rows of one variant, by exact equality on each set option."""
    filters = {"positions": positions, "stat_type": stat_type, "level": level, "frequency": frequency}
    return variant_filter(source(spark, source_dir, "qbr_ratings"), filters)


# -- per-row transforms ------------------------------------------------------


def load_stamp(spark: SparkSession, source_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """Player registry rows with the run's stamp replacing their stale ``_date_loaded`` text."""
    return with_load_stamp(source(spark, source_dir, "players"), run_timestamp(run_ts))


def downcast_floats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly statistics with every DOUBLE stored as FLOAT, NaN first becoming NULL."""
    return _downcast(source(spark, source_dir, "player_weeks"))


# -- row versions ------------------------------------------------------------


def dedupe_exact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly statistics with exact repeated rows collapsed."""
    return dedupe_exact(source(spark, source_dir, "player_weeks"))


def plays_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of each play: corrections replace earlier rows, repeats collapse."""
    return latest_by_key(source(spark, source_dir, "plays"), PLAY_KEY, "updated_at")


def injuries_latest_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest revision of each weekly injury report, with its revision count."""
    return latest_by_key(source(spark, source_dir, "injuries"), INJURY_KEY, "date_modified", count_as="n_revisions")


def seasonal_player_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-player season totals from weekly statistics, exact repeats removed."""
    return season_totals(source(spark, source_dir, "player_weeks"))


# -- loads -------------------------------------------------------------------


def load_pbp(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill play-by-play into table ``pbp``, one season at a time."""
    return _load_one(spark, source_dir, PLAYS, target, years, run_ts)


def load_weekly(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill weekly player statistics into table ``weekly``."""
    return _load_one(spark, source_dir, WEEKLY, target, years, run_ts)


def load_seasonal(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill the player-season entry into table ``seasonal``; its list-valued option is not applied."""
    return _load_one(spark, source_dir, SEASONAL, target, years, run_ts)


def load_schedules(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill game schedules into table ``schedules``."""
    return _load_one(spark, source_dir, SCHEDULES, target, years, run_ts)


def load_injuries(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill injury reports into table ``injuries``; empty early seasons still create it."""
    return _load_one(spark, source_dir, INJURIES, target, years, run_ts)


def load_snap_counts(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill snap counts into table ``snap_counts``."""
    return _load_one(spark, source_dir, SNAPS, target, years, run_ts)


def load_weekly_rosters(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill the weekly roster rows into table ``weekly_rosters``."""
    return _load_one(spark, source_dir, ROSTER_WEEKLY, target, years, run_ts)


def load_seasonal_rosters(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill the season-level roster rows into table ``seasonal_rosters``."""
    return _load_one(spark, source_dir, ROSTER_SEASON, target, years, run_ts)


def load_depth_charts(spark, source_dir, target=None, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill weekly depth charts into table ``depth_charts``."""
    return _load_one(spark, source_dir, DEPTH_CHARTS, target, years, run_ts)


def refresh_teams(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Fully refresh the team descriptions into table ``teams``."""
    return _load_one(spark, source_dir, TEAMS, target, DEFAULT_YEARS, run_ts)


def refresh_player_ids(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Fully refresh the player registry into table ``player_ids``."""
    return _load_one(spark, source_dir, PLAYER_IDS, target, DEFAULT_YEARS, run_ts)


def refresh_draft_picks(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Fully refresh the draft history into table ``draft_picks``."""
    return _load_one(spark, source_dir, DRAFT, target, DEFAULT_YEARS, run_ts)


def refresh_qbr_pro(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Fully refresh table ``qbr_pro`` with the weekly pro-level ratings."""
    return _load_one(spark, source_dir, QBR_PRO, target, DEFAULT_YEARS, run_ts)


def refresh_qbr_college(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Fully refresh table ``qbr_college`` with the weekly college-level ratings."""
    return _load_one(spark, source_dir, QBR_COLLEGE, target, DEFAULT_YEARS, run_ts)


def refresh_qbr_variants(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Refresh both rating tables from their shared source; the two read back with ``table_name``."""
    target = target or Namespace.fresh(spark)
    stamp = run_timestamp(run_ts)
    for key in (QBR_PRO, QBR_COLLEGE):
        run(spark, source_dir, target, pick=key, run_ts=stamp)
    store = TableStore(spark, target)
    parts = []
    for table in ("qbr_pro", "qbr_college"):
        t = store.read(table)
        cols = [c for c in t.columns if c != "_date_loaded"]
        parts.append(t.select(*cols, F.lit(table).alias("table_name"), "_date_loaded"))
    return parts[0].unionByName(parts[1])


def load_all_datasets(
    spark: SparkSession,
    source_dir: str,
    target: Namespace | None = None,
    years: tuple[int, int] = DEFAULT_YEARS,
    pick: str = "all",
    exclude: Iterable[str] = (),
    run_ts: datetime | None = None,
) -> DataFrame:
    """Load every picked dataset under one stamp; one report row per dataset loaded."""
    return run(spark, source_dir, target, years, pick, exclude, run_ts).report(spark)


def table_row_counts(spark: SparkSession, namespace: Namespace) -> DataFrame:
    """``table_name, n_rows`` for every table of a namespace."""
    store = TableStore(spark, namespace)
    parts = [
        store.read(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
        for t in store.tables()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    return reduce(DataFrame.unionByName, parts)


def load_empty_year_range(spark, source_dir, target=None, years=(2001, 2001), run_ts=None) -> DataFrame:
    """A run over an empty season range: only snapshot tables are written; their row counts."""
    result = run(spark, source_dir, target, years, run_ts=run_ts)
    return table_row_counts(spark, result.namespace)


def load_reconciliation(spark, source_dir, target=None, years=(2010, 2013), run_ts=None) -> DataFrame:
    """Load the whole catalog over ``years``, then compare source and written rows per table and season."""
    result = run(spark, source_dir, target, years, run_ts=run_ts)
    store = TableStore(spark, result.namespace)
    loaded = [l.spec for l in result.loads]
    return reconcile(spark, store, loaded, years, result.run_ts)


def rerun_season_append(
    spark,
    source_dir,
    target=None,
    first=(2001, 2004),
    second=(2002, 2003),
    first_ts=None,
    second_ts=None,
) -> DataFrame:
    """Load schedules over ``first``, then again over ``second``: the rerun season is appended twice."""
    target = target or Namespace.fresh(spark)
    s1 = run_timestamp(first_ts)
    run(spark, source_dir, target, first, pick=SCHEDULES, run_ts=s1)
    s2 = run_timestamp(second_ts)
    run(spark, source_dir, target, second, pick=SCHEDULES, run_ts=s2)
    return TableStore(spark, target).read("schedules")


def update_all_datasets(
    spark: SparkSession,
    source_dir: str,
    first: tuple[int, int] = (1999, 2024),
    second: tuple[int, int] = (2023, 2025),
    first_ts: datetime | None = None,
    second_ts: datetime | None = None,
) -> DataFrame:
    """Load the whole catalog over ``first``, then again over ``second`` from storage alone.

    The second run knows where the tables are stored but has none of their
    definitions, as a new session does: it finds them, appends its seasons and
    refreshes the snapshots.  Output: rows per table, season (NULL for
    snapshots) and run that wrote them.
    """
    loaded = Namespace.fresh(spark)
    run_1 = run(spark, source_dir, loaded, first, run_ts=first_ts)
    later = in_a_later_session(spark, loaded)
    run_2 = run(spark, source_dir, later, second, run_ts=second_ts)
    return rows_by_run(spark, later, [l.spec for l in run_2.loads], [run_1.run_ts, run_2.run_ts])


def in_a_later_session(spark: SparkSession, loaded: Namespace) -> Namespace:
    """The namespace registered once more from its storage, as a session finds it that did not load it."""
    later = Namespace(f"{loaded.name}_later", loaded.location)
    reopen_namespace(spark, later.name, TableStore(spark, loaded).database_path(loaded.name))
    return later


def rows_by_run(spark: SparkSession, namespace: Namespace, loaded: list[DatasetSpec], stamps: list[datetime]) -> DataFrame:
    """Rows per table, season (NULL for snapshots) and run; run n is the one with the n-th stamp."""
    store, parts = TableStore(spark, namespace), []
    for s in loaded:
        season = F.col(quote(s.season_name)) if s.seasonal else F.lit(None)
        run_of = reduce(lambda found, n: found.when(F.col("_date_loaded") == F.lit(stamps[n]), n + 1), range(len(stamps)), F)
        parts.append(
            store.read(s.table)
            .groupBy(season.cast("int").alias("season"), run_of.alias("run"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.lit(s.table).alias("table_name"), "season", "run", "n_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def latest_load_rows(spark, source_dir, target=None) -> DataFrame:
    """After a rerun, each season's rows from its latest load only."""
    return _latest_load_rows(rerun_season_append(spark, source_dir, target))


def stage_batch(spark, source_dir, target=None, years=(1999, 2003), run_ts=None) -> DataFrame:
    """The staging table after a schedules backfill: the last staged season."""
    target = target or Namespace.fresh(spark)
    run(spark, source_dir, target, years, pick=SCHEDULES, run_ts=run_ts)
    return TableStore(spark, target).read("schedules", staging=True)


def replace_table(spark, source_dir, target=None) -> DataFrame:
    """Write games as table ``t``, then replace it with teams: only teams remain."""
    store = TableStore(spark, target or Namespace.fresh(spark))
    store.ensure_namespaces(staging=False)
    store.replace_snapshot("t", source(spark, source_dir, "games"))
    store.replace_snapshot("t", source(spark, source_dir, "teams"))
    return store.read("t")


def reopen_loaded_tables(spark, source_dir, years=DEFAULT_YEARS, run_ts=None) -> DataFrame:
    """Backfill schedules, then register the namespace again from storage alone
    (as a new session would) and count rows per season of the reopened table."""
    loaded = Namespace.fresh(spark)
    run(spark, source_dir, loaded, years, pick=SCHEDULES, run_ts=run_ts)
    storage = TableStore(spark, loaded).database_path(loaded.name)
    reopened = f"{loaded.name}_reopened"
    reopen_namespace(spark, reopened, storage)
    return season_row_counts(spark.table(f"{reopened}.schedules"))


# -- reading the loaded play-by-play table ------------------------------------


def loaded_season_scan(spark, source_dir, target=None, seasons=(2010, 2013), run_ts=None) -> DataFrame:
    """Rows of seasons ``[beg, end)`` from the loaded ``pbp`` table; other season folders are never read."""
    pbp = load_one_pass(spark, source_dir, PLAYS, target, run_ts=run_ts)
    return pbp.where((F.col("season") >= seasons[0]) & (F.col("season") < seasons[1]))


def column_null_profile(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """NULL counts per season and column of the loaded ``pbp`` table."""
    return _null_profile(load_one_pass(spark, source_dir, PLAYS, target, run_ts=run_ts))


def approx_column_profile(spark, source_dir, target=None, run_ts=None) -> DataFrame:
    """Estimated distinct values per season and column of the loaded ``pbp`` table."""
    return _approx_profile(load_one_pass(spark, source_dir, PLAYS, target, run_ts=run_ts))


# -- streams -----------------------------------------------------------------


def stream_season_append(spark, source_dir, target=None, run_ts=None, max_files_per_trigger=None) -> DataFrame:
    """Ingest play-by-play as a stream into table ``pbp``, stamped and appended as rows arrive."""
    store = TableStore(spark, target or Namespace.fresh(spark))
    path = f"{source_dir.rstrip('/')}/{{plays.parquet}}"
    stream = source_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    query = stream_append(stream, store, "pbp", run_ts)
    query.awaitTermination()
    return store.read("pbp")


def stream_plays_latest(spark, source_dir, target=None, max_files_per_trigger=None) -> DataFrame:
    """Maintain the latest version of every play from play rows read as a stream."""
    store = TableStore(spark, target or Namespace.fresh(spark))
    path = f"{source_dir.rstrip('/')}/{{plays.parquet}}"
    query = stream_latest(
        source_stream(spark, path, max_files_per_trigger=max_files_per_trigger), store, "plays_latest", PLAY_KEY, "updated_at"
    )
    query.awaitTermination()
    return store.read("plays_latest")


def stream_injuries_latest(spark, source_dir, target=None, max_files_per_trigger=None) -> DataFrame:
    """Maintain the latest revision of every weekly injury report, and its revision count, from a stream of files."""
    store = TableStore(spark, target or Namespace.fresh(spark))
    path = f"{source_dir.rstrip('/')}/{{injuries.parquet}}"
    stream = source_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    query = stream_latest_counted(stream, store, "injuries_latest", INJURY_KEY, "date_modified", "n_revisions")
    query.awaitTermination()
    return store.read("injuries_latest")
