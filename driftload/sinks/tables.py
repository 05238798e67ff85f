"""Catalog tables the loader writes, and how each kind changes.

Layout under a namespace (a catalog database):

* **Seasonal tables** are external Parquet tables partitioned by season.
  Every batch is written once, to a folder of its own with one folder for each
  season, and only then published: a season new to the table gets its folder
  as partition location, a replaced season's location moves to the new folder,
  and rows for a season that is there already have their files moved beside
  the others.  Later batches add columns with one ``ALTER TABLE``.
* **Snapshot tables** are catalog views over an immutable, versioned
  Parquet folder.  A refresh writes a new version, then repoints the view
  with one ``CREATE OR REPLACE VIEW``: readers see the old rows or the new
  ones, never an empty or missing table, and a failed refresh leaves the
  old version in place.  Earlier versions are kept.
* **Staging tables** live in ``<namespace>_staging`` and show the last
  staged batch.

Every table has a small record beside its data (``<table>/_meta``) with its
kind, schema, the folder of each season, the season that brought each column and
the loads that each season holds.  Writing the record is the moment at which a
change counts.  The catalog follows, and a session that finds a record ahead of
its catalog catches up (:func:`reopen_namespace`).  So a stop at any step leaves each
season whole, as it was or as it is to be.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.names import fold, qualified, quote
from ..functions.stamp import STAMP_COLUMN
from ..functions.types import same_type, sql_type_name, storable_type
from ..operators.conform import conform, union_schema
from ..operators.schema import (
    SchemaError,
    check_case_collisions,
    check_type_drift,
    schema_diff,
)
from .storage import Storage

#: Spark's name for the folder of rows without a season.
NO_SEASON = "__HIVE_DEFAULT_PARTITION__"
ORDER_PROPERTY = "driftload.column_order"


def work_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``), if any."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def _version_name() -> str:
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


@dataclass(frozen=True)
class SeasonFiles:
    """Rows written once, with a folder for each season; no table reads them before they are published."""

    folders: dict[str, str]
    rows: dict[str, int]

    @property
    def total(self) -> int:
        return sum(self.rows.values())


def season_label(season) -> str:
    """How records and folders name a season."""
    return NO_SEASON if season is None else str(season)


@dataclass
class Namespace:
    """A target namespace and its staging twin, ``<name>_staging``.

    With ``location`` the two databases are created under that folder;
    otherwise under the session's warehouse.
    """

    name: str = "lake"
    location: str | None = None
    _paths: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def staging(self) -> str:
        return f"{self.name}_staging"

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "lake") -> Namespace:
        """A namespace of its own, under the session's shared checkpoint folder
        when one is set, else in the warehouse."""
        name = f"{prefix}_{uuid.uuid4().hex[:10]}"
        root = work_root(spark)
        return cls(name, f"{root}/{name}" if root else None)


class TableStore:
    """Table operations for one namespace in one session."""

    def __init__(self, spark: SparkSession, namespace: Namespace):
        self.spark = spark
        self.ns = namespace
        self.files = Storage(spark)
        self._staged_this_run: dict[str, list[str]] = {}
        self._own_folders: set[str] = set()
        self._superseded: dict[tuple[str, str], list[str]] = {}
        self.staged_rows: dict[str, int] = {}
        self.appended_rows: dict[str, int] = {}
        self.appended_seasons: dict[str, list[str | None]] = {}
        self._partitions: dict[str, list[str]] = {}

    # -- namespaces ------------------------------------------------------

    def ensure_namespaces(self, staging: bool = True) -> None:
        """Create the target (and staging) databases if they are absent."""
        names = [self.ns.name] + ([self.ns.staging] if staging else [])
        for db in names:
            if self.ns.location:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {quote(db)} LOCATION '{self.ns.location}/{db}.db'"
                )
            else:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")

    def reopen(self) -> list[str]:
        """Register the tables that earlier sessions left in this namespace's storage."""
        return reopen_namespace(self.spark, self.ns.name, self.database_path(self.ns.name))

    def database_path(self, db: str) -> str:
        if db not in self.ns._paths:
            rows = self.spark.sql(f"DESCRIBE DATABASE {quote(db)}").collect()
            info = {r[0]: r[1] for r in rows}
            self.ns._paths[db] = info["Location"].rstrip("/")
        return self.ns._paths[db]

    def table_path(self, table: str, staging: bool = False) -> str:
        db = self.ns.staging if staging else self.ns.name
        return f"{self.database_path(db)}/{table}"

    def fq(self, table: str, staging: bool = False) -> str:
        return qualified(self.ns.staging if staging else self.ns.name, table)

    # -- inspection ------------------------------------------------------

    def exists(self, table: str, staging: bool = False) -> bool:
        return self.spark.catalog.tableExists(self.fq(table, staging))

    def read(self, table: str, staging: bool = False) -> DataFrame:
        """The table with its columns in their logical order.

        Partitioned storage moves the season column last; the logical order
        puts it back where the first batch had it, and places each added
        column after the batch column that preceded it.
        """
        df = self.spark.table(self.fq(table, staging))
        if staging:
            return df
        order = self.column_order(table)
        if order and sorted(order) == sorted(df.columns):
            return df.select(*[F.col(quote(c)) for c in order])
        return df

    def schema(self, table: str) -> T.StructType:
        """The stored schema, in storage order (what positional inserts follow)."""
        return self.spark.table(self.fq(table)).schema

    def column_order(self, table: str) -> list[str] | None:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.fq(table)} ('{ORDER_PROPERTY}')").collect()
        value = rows[0][-1] if rows else None
        try:
            return json.loads(value)
        except (TypeError, ValueError):
            return None

    def _set_column_order(self, table: str, order: list[str]) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.fq(table)} SET TBLPROPERTIES ('{ORDER_PROPERTY}' = {_sql_string(json.dumps(order))})"
        )

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.ns.name))

    @property
    def case_sensitive(self) -> bool:
        return self.spark.conf.get("spark.sql.caseSensitive", "false").lower() == "true"

    # -- the record beside the data ---------------------------------------

    def record(self, table: str) -> dict:
        """The table's latest record; empty for a table that has none."""
        return _latest_record(self.files, self.table_path(table))

    def _note(self, table: str, record: dict | None = None, **changes) -> None:
        """Write the record anew with these changes, which count from then on."""
        record = self.record(table) if record is None else record
        record = {**record, **changes, "number": record.get("number", 0) + 1}
        self.files.write(f"{self.table_path(table)}/_meta/{record['number']:012d}.json", json.dumps(record))

    def column_history(self) -> DataFrame:
        """Columns of the namespace's seasonal tables and the season that brought each.

        Output: ``table_name, column_name, data_type, first_season``, from the
        metadata records alone.  ``first_season`` is NULL for a column that
        came with a batch of no one season, such as an upsert.
        """
        rows = []
        for table, meta in _records(self.files, self.database_path(self.ns.name)).items():
            if meta["kind"] == "seasonal":
                first = meta.get("first_seasons", {})
                fields = T.StructType.fromJson(json.loads(meta["schema"])).fields
                rows += [(table, f.name, sql_type_name(f.dataType), first.get(f.name)) for f in fields]
        return self.spark.createDataFrame(
            rows, "table_name string, column_name string, data_type string, first_season int"
        )

    # -- seasonal tables -------------------------------------------------

    def write_seasons(self, table: str, batch: DataFrame, season_col: str, season: int | None = None) -> SeasonFiles:
        """Write a batch beside the table's data, each season to a folder of its own.

        One job without a shuffle: each task writes the seasons it holds, so a
        large season is spread over many tasks.  With ``season``, which every row
        must belong to, tasks need no sort by season.
        """
        path = f"{self.table_path(table)}/{_version_name()}"
        self._own_folders.add(path)
        counted, rows = _counted(batch)
        try:
            if season is None:
                counted.write.partitionBy(season_col).parquet(path)
            else:
                folder = f"{path}/{season_col}={season}"
                counted.drop(F.col(quote(season_col))).write.parquet(folder)
        except Exception:
            self.files.remove(path)
            raise
        folders = {unquote(name.partition("=")[2]): f"{path}/{name}" for name in self.files.names(path) if "=" in name}
        if len(folders) <= 1:
            counts = dict.fromkeys(folders, rows())
        else:
            written = self.spark.read.schema(batch.schema).parquet(path)
            counts = {season_label(r[0]): r[1] for r in written.groupBy(F.col(quote(season_col))).count().collect()}
        return SeasonFiles({label: folder for label, folder in folders.items() if counts.get(label)}, counts)

    def written_rows(self, files: SeasonFiles, schema: T.StructType) -> DataFrame:
        """The rows of written seasons, published or not."""
        if not files.folders:
            return self.spark.createDataFrame([], schema)
        root = next(iter(files.folders.values())).rpartition("/")[0]
        return self.spark.read.schema(schema).option("basePath", root).parquet(*files.folders.values())

    def discard(self, files: SeasonFiles, keep: list = ()) -> None:
        """Delete written seasons that are not to be published."""
        kept = set(map(season_label, keep))
        for label, folder in files.folders.items():
            if label not in kept:
                self.files.remove(folder)

    def define_seasonal(
        self, table: str, schema: T.StructType, season_col: str, first_seasons: Mapping[str, int] | None = None
    ) -> None:
        """Create an empty season-partitioned table with these columns."""
        data = [f for f in schema.fields if f.name != season_col]
        stored = T.StructType([T.StructField(f.name, f.dataType) for f in [*data, schema[season_col]]])
        self._note(
            table, kind="seasonal", schema=stored.json(), partition_by=[season_col], current=self.table_path(table),
            order=schema.names, first_seasons=dict(first_seasons or {}), seasons={}, loads={}, moves=[],
        )
        _register(self.spark, self.fq(table), self.record(table))
        self._partitions[table] = [season_col]

    def publish(
        self,
        table: str,
        files: SeasonFiles,
        seasons: list | None = None,
        stamp: datetime | None = None,
        replace: bool = False,
        progress: tuple[str, int] | None = None,
    ) -> None:
        """Make written seasons part of the table (of ``seasons`` only those), together and at once.

        Rows join those that a season has; with ``replace`` they take their
        place, and each of ``seasons`` that was not written becomes empty.
        ``stamp`` notes the load that these seasons, empty ones too, now hold,
        and ``progress`` the stream and increment that brought them.
        """
        record, (season_col,) = self.record(table), self._partition_columns(table)
        self._move(record["moves"])
        held, wanted = record["seasons"], [*files.folders] if seasons is None else [season_label(s) for s in seasons]
        written = {label: files.folders[label] for label in wanted if label in files.folders}
        placed = {label: folder for label, folder in written.items() if replace or label not in held}
        moves = [[folder, held[label]] for label, folder in written.items() if label not in placed]
        gone = [label for label in wanted if replace and label in held and label not in written]
        loads = {k: list(v) for k, v in record["loads"].items()}
        for label in wanted if stamp else []:
            loads[label] = ([] if replace else loads.get(label, [])) + [stamp.isoformat()]
        self._note(
            table, record, seasons={**{k: v for k, v in held.items() if k not in gone}, **placed}, loads=loads, moves=moves,
            streams={**record.get("streams", {}), **dict([progress] if progress else [])},
        )
        _place_seasons(self.spark, self.fq(table), season_col, {k: v for k, v in placed.items() if k not in held})
        for label in placed.keys() & held.keys():
            where = _partition(season_col, label)
            self.spark.sql(f"ALTER TABLE {self.fq(table)} {where} SET LOCATION {_sql_string(placed[label])}")
        for label in gone:
            self.spark.sql(f"ALTER TABLE {self.fq(table)} DROP IF EXISTS {_partition(season_col, label)}")
        if moves:
            self._move(moves)
            self.spark.catalog.refreshTable(self.fq(table))
        for label in (placed.keys() & held.keys()) | set(gone):
            self._supersede(table, label, held[label])

    def _move(self, moves: list[list[str]]) -> None:
        for source, target in moves:
            self.files.move_files(source, target)

    def _supersede(self, table: str, label: str, folder: str) -> None:
        """Delete what this run wrote for a season and replaced, but for the last such folder, which readers may be at."""
        if folder.rpartition("/")[0] in self._own_folders:
            earlier = self._superseded.setdefault((table, label), [])
            earlier.append(folder)
            if len(earlier) > 1:
                self.files.remove(earlier.pop(0))

    def create_seasonal(
        self,
        table: str,
        batch: DataFrame,
        season_col: str,
        first_seasons: Mapping[str, int] | None = None,
        stamp: datetime | None = None,
        season: int | None = None,
    ) -> int:
        """Create a season-partitioned table from its first batch; returns rows written.

        An empty batch still creates the table with all its columns.
        ``first_seasons`` names the season that brought each column.
        """
        check_case_collisions(batch.schema)
        batch = _storable(batch)
        files = self.write_seasons(table, batch, season_col, season)
        self.define_seasonal(table, batch.schema, season_col, first_seasons)
        self.publish(table, files, None if season is None else [season], stamp)
        return files.total

    def validate(self, table: str, batch: T.StructType) -> None:
        """Reject a batch before anything changes: colliding names or types that cannot convert."""
        check_case_collisions(batch)
        check_type_drift(batch, self.schema(table), self.case_sensitive)

    def add_columns(
        self, table: str, batch: T.StructType, first_seasons: Mapping[str, int] | None = None
    ) -> list[str]:
        """Add the batch's new columns to the table, all in one statement, and new inner fields to nested columns.

        Columns are added as nullable with the batch's types (an untyped
        column as STRING), in batch order; no data file is rewritten and old
        rows read NULL in them.  ``first_seasons`` names the season that
        brought each column.  Returns the added names.
        """
        new, evolved = schema_diff(batch, self.schema(table), self.case_sensitive), self.evolved_schema(table, batch)
        wider = any(not same_type(f.dataType, evolved[f.name].dataType) for f in self.schema(table).fields)
        if not new and not wider:
            return []
        order = self.column_order(table) or self.schema(table).names
        if new:
            cols = ", ".join(f"{quote(c.name)} {storable_type(c.data_type).simpleString()}" for c in new)
            self.spark.sql(f"ALTER TABLE {self.fq(table)} ADD COLUMNS ({cols})")
        if wider:
            self._set_types(table, evolved)
        self.spark.catalog.refreshTable(self.fq(table))
        order = _merge_order(order, batch.names, [c.name for c in new])
        self._set_column_order(table, order)
        brought = {c.name: first_seasons[c.name] for c in new if c.name in (first_seasons or {})}
        earlier = self.record(table).get("first_seasons", {})
        self._note(table, schema=self.schema(table).json(), order=order, first_seasons={**earlier, **brought})
        return [c.name for c in new]

    def evolved_schema(self, table: str, batch: T.StructType) -> T.StructType:
        """The stored schema as it will be once the batch's new columns and inner fields are added."""
        return union_schema([self.schema(table), batch], self.case_sensitive)

    def _set_types(self, table: str, evolved: T.StructType) -> None:
        """Give the table's columns their types in ``evolved``.

        SQL cannot add a field inside a column of a file table, so this asks the
        catalog, as ``ALTER TABLE ... ADD COLUMNS`` does itself.
        """
        partition = self._partition_columns(table)
        data = T.StructType([T.StructField(f.name, evolved[f.name].dataType) for f in self.schema(table).fields if f.name not in partition])
        session = self.spark._jsparkSession
        state = session.sessionState()
        name = state.sqlParser().parseTableIdentifier(self.fq(table))
        state.catalog().alterTableDataSchema(name, session.parseDataType(data.json()))

    def _partition_columns(self, table: str) -> list[str]:
        """Partition columns of a table; they never change, so they are looked up once."""
        if table not in self._partitions:
            cols = self.spark.catalog.listColumns(self.fq(table))
            self._partitions[table] = [c.name for c in cols if c.isPartition]
        return self._partitions[table]

    def append_evolving(
        self,
        table: str,
        batch: DataFrame,
        season: int | None = None,
        first_seasons: Mapping[str, int] | None = None,
        stamp: datetime | None = None,
        progress: tuple[str, int] | None = None,
    ) -> list[str]:
        """Append a batch by name, adding its new columns.  Returns the added columns.

        The batch is checked, converted to the table's types and written
        before anything about the table changes, so a failure leaves it as it
        was.  Pass ``season`` when every row belongs to that season, and
        ``progress`` for an increment of a stream.
        """
        self.validate(table, batch.schema)
        (season_col,) = self._partition_columns(table)
        shaped = conform(batch, self.evolved_schema(table, batch.schema), self.case_sensitive)
        files = self.write_seasons(table, shaped, season_col, season)
        added = self.add_columns(table, batch.schema, first_seasons)
        self.publish(table, files, None if season is None else [season], stamp, progress=progress)
        self.appended_rows[table] = files.total
        self.appended_seasons[table] = [None if label == NO_SEASON else label for label in files.folders]
        return added

    def replace_seasons(self, table: str, batch: DataFrame, seasons: list, stamp: datetime | None = None) -> int:
        """Replace all rows of ``seasons`` with those of the batch, which may read the table; returns rows written.

        Each season changes at once; the others are untouched.  A season without
        rows in the batch becomes empty.
        """
        self.validate(table, batch.schema)
        (season_col,) = self._partition_columns(table)
        shaped = conform(batch, self.evolved_schema(table, batch.schema), self.case_sensitive)
        files = self.write_seasons(table, shaped, season_col)
        others = sorted(files.folders.keys() - {season_label(s) for s in seasons})
        if others:
            self.discard(files)
            raise SchemaError(f"batch for {table} holds rows of other seasons: {', '.join(others)}")
        self.add_columns(table, batch.schema, dict.fromkeys(batch.columns, seasons[0]) if len(seasons) == 1 else None)
        self.publish(table, files, seasons, stamp, replace=True)
        return files.total

    def replace_season(self, table: str, season_col: str, season: int, batch: DataFrame) -> None:
        """Replace one season's stored rows with ``batch``; other seasons are untouched.

        A batch that holds rows of another season, or of none, is rejected.
        """
        if fold(season_col) not in map(fold, batch.columns):
            batch = batch.withColumn(season_col, F.lit(season))
        self.replace_seasons(table, batch, [season])

    # -- staging ---------------------------------------------------------

    def show_staged(self, table: str, columns: list[str], seasons: list[int], stamp: datetime) -> None:
        """Let the staging table show the rows that the load ``stamp`` brought to these seasons of the table.

        Their files were written apart and then became the table's own, so
        they are not kept twice.
        """
        name, (season_col,) = self.fq(table, staging=True), self._partition_columns(table)
        self._drop_other(table, "VIEW", staging=True)
        chosen = ", ".join(map(quote, columns))
        among = ", ".join(str(int(season)) for season in seasons) or "NULL"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT {chosen} FROM {self.fq(table)} WHERE {quote(season_col)} IN ({among}) "
            f"AND {quote(STAMP_COLUMN)} = timestamp_micros({_micros(stamp)})"
        )

    def _drop_other(self, table: str, kind: str, staging: bool = False) -> None:
        """Drop a view that is to become a table, or the other way round; an external table's files stay."""
        if self.exists(table, staging) and (self._kind(table, staging) == "VIEW") != (kind == "VIEW"):
            self.spark.sql(f"DROP {'TABLE' if kind == 'VIEW' else 'VIEW'} {self.fq(table, staging)}")

    def stage(self, table: str, batch: DataFrame) -> DataFrame:
        """Write the batch as ``<namespace>_staging.<table>`` and return its files read back.

        The staging table keeps only the last staged batch.  Staging also
        cuts the batch's lineage: the append reads finished files.
        """
        check_case_collisions(batch.schema)
        path = f"{self.table_path(table, staging=True)}/{_version_name()}"
        untyped = {f.name: F.lit(None) for f in batch.schema.fields if isinstance(f.dataType, T.NullType)}
        batch, rows = _counted(_storable(batch))
        self._drop_other(table, "TABLE", staging=True)
        (
            batch
            .write.format("parquet")
            .mode("overwrite")
            .option("path", path)
            .saveAsTable(self.fq(table, staging=True))
        )
        earlier = self._staged_this_run.setdefault(table, [])
        for old in earlier:
            self.files.remove(old)
        earlier[:] = [path]
        self.staged_rows[table] = rows()
        # The version folder itself, so a later stage of the same table may
        # read this batch while it replaces the staging table.
        staged = self.spark.read.schema(batch.schema).parquet(path)
        return staged.withColumns(untyped) if untyped else staged

    # -- snapshots -------------------------------------------------------

    def write_snapshot(self, table: str, batch: DataFrame) -> tuple[str, T.StructType, int]:
        """Write a snapshot to a new version folder that nothing reads yet; returns the folder, its schema and rows."""
        check_case_collisions(batch.schema)
        path = f"{self.table_path(table)}/{_version_name()}"
        batch, rows = _counted(_storable(batch))
        try:
            batch.write.parquet(path)
        except Exception:
            self.files.remove(path)
            raise
        return path, batch.schema, rows()

    def replace_snapshot(self, table: str, batch: DataFrame, stamp: datetime | None = None) -> int:
        """Replace a table's rows and columns with the batch; returns rows written.

        The batch is written to a new version folder first; only when that
        succeeds is the view repointed, in one catalog statement.
        """
        path, schema, rows = self.write_snapshot(table, batch)
        self.publish_snapshot(table, path, schema, stamp)
        return rows

    def publish_snapshot(self, table: str, path: str, schema: T.StructType, stamp: datetime | None = None) -> None:
        """Let the table show the snapshot written at ``path``."""
        # An earlier table of this name becomes a view over the new version.
        self._drop_other(table, "VIEW")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.fq(table)} AS SELECT * FROM parquet.`{path}`")
        self.record_view(table, schema, path, stamp=stamp)

    def record_view(
        self, table: str, schema: T.StructType, path: str, columns: list[str] | None = None, stamp: datetime | None = None
    ) -> None:
        """Note that ``table`` is a view over ``path``, so that a later session can find it again."""
        loads = {"": [stamp.isoformat()]} if stamp else {}
        self._note(table, kind="snapshot", schema=schema.json(), partition_by=[], current=path, order=columns, loads=loads)

    def _kind(self, table: str, staging: bool = False) -> str:
        return self.spark.catalog.getTable(f"{self.ns.staging if staging else self.ns.name}.{table}").tableType


def _micros(stamp: datetime) -> int:
    return round(stamp.timestamp() * 1_000_000)


def _partition(season_col: str, label: str) -> str:
    value = "NULL" if label == NO_SEASON else label if label.lstrip("-").isdigit() else _sql_string(label)
    return f"PARTITION ({quote(season_col)} = {value})"


def _place_seasons(spark: SparkSession, fq: str, season_col: str, folders: Mapping[str, str]) -> None:
    """Add seasons at their folders, all in one statement."""
    places = " ".join(f"{_partition(season_col, label)} LOCATION {_sql_string(folder)}" for label, folder in folders.items())
    if places:
        spark.sql(f"ALTER TABLE {fq} ADD IF NOT EXISTS {places}")


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _merge_order(order: list[str], batch: list[str], new: list[str]) -> list[str]:
    """Place each new column right after the column that precedes it in the batch."""
    out = list(order)
    for name in new:
        i = batch.index(name)
        before = batch[i - 1] if i > 0 else None
        at = out.index(before) + 1 if before in out else (0 if before is None else len(out))
        out.insert(at, name)
    return out


def _counted(df: DataFrame):
    """Attach a row counter that fills in when the DataFrame is written."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    return observed, lambda: int(obs.get["rows"])


def _storable(df: DataFrame) -> DataFrame:
    """Untyped columns cannot be appended to later, so store them as text."""
    types = {f.name: storable_type(f.dataType) for f in df.schema.fields}
    if all(same_type(f.dataType, types[f.name]) for f in df.schema.fields):
        return df
    return df.select(
        *[
            (F.col(quote(f.name)) if same_type(f.dataType, types[f.name]) else F.col(quote(f.name)).cast(types[f.name])).alias(f.name)
            for f in df.schema.fields
        ]
    )


def _latest_record(files: Storage, table_path: str) -> dict:
    names = [name for name in files.names(f"{table_path}/_meta") if name.endswith(".json")]
    return json.loads(files.read(f"{table_path}/_meta/{names[-1]}")) if names else {}


def _records(files: Storage, storage: str) -> dict[str, dict]:
    """The latest record of each table stored under a database folder."""
    records = {name: _latest_record(files, f"{storage}/{name}") for name in files.names(storage)}
    return {name: record for name, record in records.items() if record}


def _register(spark: SparkSession, fq: str, record: dict) -> None:
    """Create the catalog's entry for a recorded table."""
    if record["kind"] == "snapshot":
        columns = ", ".join(map(quote, record.get("order") or [])) or "*"
        spark.sql(f"CREATE OR REPLACE VIEW {fq} AS SELECT {columns} FROM parquet.`{record['current']}`")
        return
    (season_col,) = record["partition_by"]
    schema = T.StructType.fromJson(json.loads(record["schema"]))
    spark.sql(
        f"CREATE TABLE {fq} ({_ddl(schema)}) USING parquet PARTITIONED BY ({quote(season_col)}) "
        f"LOCATION {_sql_string(record['current'])} "
        f"TBLPROPERTIES ('{ORDER_PROPERTY}' = {_sql_string(json.dumps(record['order']))})"
    )
    _place_seasons(spark, fq, season_col, record["seasons"])


def reopen_namespace(spark: SparkSession, name: str, storage: str) -> list[str]:
    """Register the tables stored under ``storage`` (a namespace's database
    folder) as database ``name``, as a new session must after the catalog
    that loaded them is gone.

    Follows each table's latest record: seasons are put at their folders, file
    moves that a stop cut short are finished, and snapshot views show
    their current version.  Returns the tables registered.
    """
    storage, files = storage.rstrip("/"), Storage(spark)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION {_sql_string(storage)}")
    records = _records(files, storage)
    for table, record in records.items():
        for source, target in record.get("moves") or []:
            files.move_files(source, target)
        if not spark.catalog.tableExists(qualified(name, table)):
            _register(spark, qualified(name, table), record)
    return list(records)
