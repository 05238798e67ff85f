"""Questions across the football tables: weekly player panel, team seasons and broken references."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import latest_by_key
from ..sinks.tables import Namespace, TableStore
from .jobs import PLAY_KEY, source

PANEL_KEY = ("player_id", "season", "week")
UNMATCHED_SNAPS = "unmatched_snap_counts"

#: Target column, and the columns of other tables that refer to it.
REFERENCES = {
    ("games", "game_id"): {"plays": ["game_id"], "snap_counts": ["game_id"]},
    ("players", "player_id"): {
        "plays": ["passer_player_id", "rusher_player_id", "receiver_player_id"],
        "player_weeks": ["player_id"],
        "injuries": ["gsis_id"],
        "rosters": ["player_id"],
        "depth_charts": ["gsis_id"],
        "draft_picks": ["gsis_id"],
    },
    ("players", "pfr_id"): {"snap_counts": ["pfr_player_id"]},
    ("players", "espn_id"): {"qbr_ratings": ["espn_id"]},
    ("teams", "team_abbr"): {
        "games": ["home_team", "away_team"],
        "plays": ["posteam", "defteam"],
        "player_weeks": ["recent_team"],
        "injuries": ["team"],
        "snap_counts": ["team", "opponent"],
        "rosters": ["team"],
        "depth_charts": ["club_code"],
        "draft_picks": ["team"],
        "players": ["team_abbr"],
    },
}


def _number(name: str) -> Column:
    """A floating-point column with NaN as NULL."""
    return F.when(~F.isnan(name), F.col(name))


def player_week_panel(spark: SparkSession, source_dir: str, target: Namespace | None = None) -> DataFrame:
    """One row per player and week that any weekly source knows, with what each source says.

    Snap counts name players by another id.  Rows whose id belongs to no player
    or to several are written to table ``unmatched_snap_counts`` of ``target``.
    What a source lacks is NULL.  The sources are stacked and meet in one
    aggregate by key, so there is one shuffle instead of a chain of outer joins.
    """
    owners = source(spark, source_dir, "players").where("pfr_id IS NOT NULL").groupBy(F.col("pfr_id").alias("pfr_player_id"))
    owners = owners.agg(F.min("player_id").alias("player_id"), F.max("player_id").alias("other"))
    owners = owners.where("player_id = other").drop("other")

    snaps = source(spark, source_dir, "snap_counts")
    store = TableStore(spark, target or Namespace.fresh(spark))
    store.ensure_namespaces(staging=False)
    store.replace_snapshot(UNMATCHED_SNAPS, snaps.join(owners, "pfr_player_id", "left_anti").select(snaps.columns))

    counts = ["offense_snaps", "defense_snaps", "st_snaps"]
    snaps = snaps.select("game_id", "pfr_player_id", "season", "week", *[_number(c).alias(c) for c in counts]).distinct()
    rosters = source(spark, source_dir, "rosters").where("frequency = 'weekly' AND week IS NOT NULL")
    parts = [
        source(spark, source_dir, "player_weeks").select(*PANEL_KEY, _number("fantasy_points").alias("fantasy_points")),
        source(spark, source_dir, "injuries").select(
            F.col("gsis_id").alias("player_id"), "season", "week", F.struct("date_modified", "report_status").alias("report")
        ),
        rosters.select(*PANEL_KEY, F.struct("updated_at", "team", "status").alias("roster")),
        snaps.join(owners, "pfr_player_id").select(*PANEL_KEY, *counts),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merged = rows.groupBy(*PANEL_KEY).agg(
        F.max("roster").alias("roster"), F.max("report").alias("report"), F.max("fantasy_points").alias("fantasy_points"),
        *[F.sum(c).alias(c) for c in counts],
    )
    return merged.select(
        *PANEL_KEY, "roster.team", F.col("roster.status").alias("roster_status"), "report.report_status", "fantasy_points", *counts
    )


def team_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each team's record, points, and yards and expected points of its own plays, by season and part of the season.

    Only finished games count, and each play in its latest version.  Plays are
    reduced to one row per game and team before they meet the schedule.
    """
    plays = source(spark, source_dir, "plays").select(*PLAY_KEY, "updated_at", "posteam", "yards_gained", "epa")
    offense = latest_by_key(plays, PLAY_KEY, "updated_at").groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.sum("yards_gained").alias("yards"),
        F.sum(_number("epa")).alias("epa"), F.count(_number("epa")).alias("n_epa"),
    )
    games = source(spark, source_dir, "games").where("home_score IS NOT NULL AND away_score IS NOT NULL")
    sides = [
        F.struct(F.col(f"{a}_team").alias("team"), F.col(f"{a}_score").alias("own"), F.col(f"{b}_score").alias("other"))
        for a, b in (("home", "away"), ("away", "home"))
    ]
    season_type = F.when(F.col("game_type") == "REG", "REG").otherwise("POST").alias("season_type")
    results = games.select("game_id", "season", season_type, F.inline(F.array(*sides)))
    return results.join(offense, ["game_id", "team"], "left").groupBy("season", "season_type", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("own") > F.col("other")).alias("wins"),
        F.count_if(F.col("own") < F.col("other")).alias("losses"),
        F.count_if(F.col("own") == F.col("other")).alias("ties"),
        F.sum("own").alias("points_for"),
        F.sum("other").alias("points_against"),
        F.coalesce(F.sum("n_plays"), F.lit(0)).alias("n_plays"),
        F.sum("yards").alias("yards"),
        F.try_divide(F.sum("epa"), F.sum("n_epa")).alias("epa_mean"),
    )


def broken_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference between tables: rows with a value, rows whose value the target lacks, and how many such values.

    Each table is read once.  Values are counted before they are compared with
    the targets, so a value that fills many rows travels as one.
    """
    names = "table_name string, column_name string, target_table string, target_column string"
    references, by_table = [], {}
    for (target, target_column), tables in REFERENCES.items():
        for table, columns in tables.items():
            for column in columns:
                references.append((table, column, target, target_column))
                by_table.setdefault(table, []).append((column, target, target_column))

    used = []
    for table, columns in by_table.items():
        rows = source(spark, source_dir, table)
        if table == "qbr_ratings":
            rows = rows.where("level = 'pro'")  # college players have ids of their own
        values = [
            F.struct(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(target).alias("target_table"),
                F.lit(target_column).alias("target_column"), F.col(column).cast("string").alias("value"),
            )
            for column, target, target_column in columns
        ]
        used.append(rows.select(F.inline(F.array(*values))))
    used = reduce(DataFrame.unionByName, used).where("value IS NOT NULL")
    used = used.groupBy(*used.columns).agg(F.count(F.lit(1)).alias("n"))

    known = [
        source(spark, source_dir, table).select(
            F.lit(table).alias("target_table"), F.lit(column).alias("target_column"), F.col(column).cast("string").alias("value")
        )
        for table, column in REFERENCES
    ]
    known = reduce(DataFrame.unionByName, known).distinct().withColumn("known", F.lit(True))
    broken = F.col("known").isNull()
    reference = ["table_name", "column_name", "target_table", "target_column"]
    counted = used.join(known, ["target_table", "target_column", "value"], "left").groupBy(*reference).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(broken, F.col("n"))).alias("n_broken"), F.count_if(broken).alias("n_broken_values")
    )
    return spark.createDataFrame(references, names).join(counted, reference, "left").na.fill(0)


def game_drives(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row for each drive: a team's unbroken run of plays within a half, numbered in each game.

    Plays count in their latest version.  A game has a few hundred plays, so
    grouping by game leaves no large group.
    """
    plays = latest_by_key(source(spark, source_dir, "plays"), PLAY_KEY, "updated_at").where("posteam IS NOT NULL")
    in_order = Window.partitionBy("game_id").orderBy("play_id")
    side = F.struct("posteam", F.when(F.col("qtr") <= 2, 1).when(F.col("qtr") <= 4, 2).otherwise(F.col("qtr")).alias("half"))
    begins = F.when(F.lag("side").over(in_order).eqNullSafe(F.col("side")), 0).otherwise(1)
    drives = plays.withColumn("side", side).withColumn("begins", begins).withColumn("drive", F.sum("begins").over(in_order))
    return drives.groupBy("game_id", F.col("drive").cast("int").alias("drive")).agg(
        F.first("posteam").alias("posteam"),
        F.min("play_id").alias("first_play_id"),
        F.max("play_id").alias("last_play_id"),
        F.count(F.lit(1)).alias("n_plays"),
        F.min_by("yardline_100", F.when(F.col("yardline_100").isNotNull(), F.col("play_id"))).alias("start_yardline"),
        F.sum("yards_gained").alias("yards"),
        F.sum(_number("epa")).alias("epa"),
        F.max(F.when(F.col("touchdown") == 1, 1).otherwise(0)).alias("touchdown"),
    )


def _plain(name: str) -> Column:
    """Text in lower case, without white space at its ends and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(F.col(name), r"\s+", " ")))


def resolve_snap_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry player behind each player id of the snap counts, and whether the id or the name tells.

    A name counts only where no player has the id, and only if it leads to one
    player without an id of their own and that player to no other id.
    """
    players, snaps = source(spark, source_dir, "players"), source(spark, source_dir, "snap_counts")
    ids = snaps.groupBy("pfr_player_id").agg(F.count(F.lit(1)).alias("n_rows"))
    owners = players.where("pfr_id IS NOT NULL").groupBy(F.col("pfr_id").alias("pfr_player_id")).agg(
        F.min("player_id").alias("owner"), F.max("player_id").alias("other_owner")
    )
    named = snaps.select("pfr_player_id", _plain("player").alias("name"), _plain("position").alias("place")).distinct()
    free = players.where("pfr_id IS NULL").select("player_id", _plain("full_name").alias("name"), _plain("position").alias("place"))
    pairs = named.join(owners, "pfr_player_id", "left_anti").join(free, ["name", "place"]).select("pfr_player_id", "player_id").distinct()
    one = lambda group, member: pairs.groupBy(group).agg(F.min(member).alias(member), F.max(member).alias("last")).where(f"{member} = last")
    by_name = one("pfr_player_id", "player_id").select("pfr_player_id", F.col("player_id").alias("namesake"))
    alone = one("player_id", "pfr_player_id").select(F.col("player_id").alias("namesake"))
    by_name = by_name.join(alone, "namesake", "left_semi")
    by_id = F.when(F.col("owner") == F.col("other_owner"), F.col("owner"))
    player = F.coalesce(by_id, "namesake")
    how = F.when(by_id.isNotNull(), "id").when(F.col("namesake").isNotNull(), "name").otherwise("none")
    found = ids.join(owners, "pfr_player_id", "left").join(by_name, "pfr_player_id", "left")
    return found.select("pfr_player_id", player.alias("player_id"), how.alias("matched_by"), "n_rows")
