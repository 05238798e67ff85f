"""Reference SQL for the football jobs whose results do not depend on the load time.

Each constant states, over the source tables registered under their own
names, the rows the job of the same name returns.  The tests compare each
job with its statement in DuckDB.
"""

CATALOG_SCAN = """
SELECT dataset_key, table_name, source_table,
       CASE WHEN seasonal THEN 'seasonal' ELSE 'snapshot' END AS mode,
       CASE WHEN seasonal THEN season_column END AS season_column,
       coalesce(downcast, false) AS downcast,
       list_filter([CASE WHEN positions IS NOT NULL THEN 'positions=' || positions END,
                    CASE WHEN stat_type IS NOT NULL THEN 'stat_type=' || stat_type END,
                    CASE WHEN level IS NOT NULL THEN 'level=' || level END,
                    CASE WHEN frequency IS NOT NULL THEN 'frequency=' || frequency END],
                   lambda x: x IS NOT NULL) AS filters,
       CASE WHEN s_type IS NOT NULL THEN ['s_type'] ELSE CAST([] AS VARCHAR[]) END AS unapplied
FROM feed_catalog
"""

CATALOG_SELECTION = """
SELECT dataset_key, CAST(catalog_order AS INTEGER) AS catalog_order
FROM feed_catalog
WHERE dataset_key NOT IN ('qbr_college', 'snap_share')
"""

SEASON_RANGE_SCAN = "SELECT * FROM plays WHERE season >= 2003 AND season < 2006"

SNAPSHOT_SCAN = "SELECT * FROM teams"

VARIANT_SELECTION = "SELECT * FROM qbr_ratings WHERE level = 'college' AND frequency = 'season'"

DOWNCAST_FLOATS = """
SELECT * REPLACE (
  CAST(CASE WHEN CAST(passing_yards AS VARCHAR) = 'nan' THEN NULL ELSE passing_yards END AS FLOAT) AS passing_yards,
  CAST(CASE WHEN CAST(interceptions AS VARCHAR) = 'nan' THEN NULL ELSE interceptions END AS FLOAT) AS interceptions,
  CAST(CASE WHEN CAST(sacks AS VARCHAR) = 'nan' THEN NULL ELSE sacks END AS FLOAT) AS sacks,
  CAST(CASE WHEN CAST(rushing_yards AS VARCHAR) = 'nan' THEN NULL ELSE rushing_yards END AS FLOAT) AS rushing_yards,
  CAST(CASE WHEN CAST(receiving_yards AS VARCHAR) = 'nan' THEN NULL ELSE receiving_yards END AS FLOAT) AS receiving_yards,
  CAST(CASE WHEN CAST(fantasy_points AS VARCHAR) = 'nan' THEN NULL ELSE fantasy_points END AS FLOAT) AS fantasy_points,
  CAST(CASE WHEN CAST(fantasy_points_ppr AS VARCHAR) = 'nan' THEN NULL ELSE fantasy_points_ppr END AS FLOAT) AS fantasy_points_ppr,
  CAST(CASE WHEN CAST(target_share AS VARCHAR) = 'nan' THEN NULL ELSE target_share END AS FLOAT) AS target_share)
FROM player_weeks
"""

DEDUPE_EXACT_ROWS = "SELECT DISTINCT * FROM player_weeks"

PLAYS_LATEST_VERSION = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) AS rn FROM plays)
WHERE rn = 1
"""

INJURIES_LATEST_STATUS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *,
         row_number() OVER (PARTITION BY gsis_id, season, week ORDER BY date_modified DESC) AS rn,
         count(*) OVER (PARTITION BY gsis_id, season, week) AS n_revisions
  FROM injuries)
WHERE rn = 1
"""

SEASONAL_PLAYER_TOTALS = """
SELECT player_id, season, season_type, count(*) AS games,
       CAST(sum(completions) AS BIGINT) AS completions, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(passing_tds) AS BIGINT) AS passing_tds, CAST(sum(carries) AS BIGINT) AS carries,
       CAST(sum(rushing_tds) AS BIGINT) AS rushing_tds, CAST(sum(receptions) AS BIGINT) AS receptions,
       CAST(sum(targets) AS BIGINT) AS targets, CAST(sum(receiving_tds) AS BIGINT) AS receiving_tds,
       sum(passing_yards) AS passing_yards, sum(interceptions) AS interceptions,
       sum(rushing_yards) AS rushing_yards, sum(receiving_yards) AS receiving_yards,
       sum(fantasy_points) AS fantasy_points
FROM (SELECT DISTINCT * FROM player_weeks)
GROUP BY player_id, season, season_type
"""

REPLACE_TABLE = "SELECT * FROM teams"

LOAD_EMPTY_YEAR_RANGE = """
SELECT 'teams' AS table_name, count(*) AS n_rows FROM teams
UNION ALL SELECT 'player_ids', count(*) FROM players
UNION ALL SELECT 'draft_picks', count(*) FROM draft_picks
UNION ALL SELECT 'qbr_pro', count(*) FROM qbr_ratings WHERE level = 'pro' AND frequency = 'weekly'
UNION ALL SELECT 'qbr_college', count(*) FROM qbr_ratings WHERE level = 'college' AND frequency = 'weekly'
"""

LOAD_RECONCILIATION = """
WITH grid AS (
  SELECT t.table_name, CAST(s.range AS INTEGER) AS season
  FROM (VALUES ('pbp'), ('weekly'), ('seasonal'), ('seasonal_rosters'), ('weekly_rosters'),
               ('schedules'), ('depth_charts'), ('injuries'), ('snap_counts')) AS t(table_name),
       range(2010, 2013) AS s),
counts AS (
  SELECT 'pbp' AS table_name, season, count(*) AS n FROM plays GROUP BY season
  UNION ALL SELECT 'weekly', season, count(*) FROM player_weeks GROUP BY season
  UNION ALL SELECT 'seasonal', season, count(*) FROM player_weeks GROUP BY season
  UNION ALL SELECT 'seasonal_rosters', season, count(*) FROM rosters WHERE frequency = 'season' GROUP BY season
  UNION ALL SELECT 'weekly_rosters', season, count(*) FROM rosters WHERE frequency = 'weekly' GROUP BY season
  UNION ALL SELECT 'schedules', season, count(*) FROM games GROUP BY season
  UNION ALL SELECT 'depth_charts', season, count(*) FROM depth_charts GROUP BY season
  UNION ALL SELECT 'injuries', season, count(*) FROM injuries GROUP BY season
  UNION ALL SELECT 'snap_counts', season, count(*) FROM snap_counts GROUP BY season)
SELECT g.table_name, g.season, coalesce(c.n, 0) AS source_rows, coalesce(c.n, 0) AS target_rows, true AS matched
FROM grid g LEFT JOIN counts c ON g.table_name = c.table_name AND g.season = c.season
"""

REOPEN_LOADED_TABLES = """
SELECT season, count(*) AS n_rows FROM games WHERE season >= 1999 AND season < 2025 GROUP BY season
"""

LOAD_CATALOG_TO_JDBC = """
SELECT *, CAST(1 AS BIGINT) AS n_stamps FROM (
SELECT 'pbp' AS table_name, season, count(*) AS n_rows FROM plays WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'weekly', season, count(*) FROM player_weeks WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'seasonal', season, count(*) FROM player_weeks WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'seasonal_rosters', season, count(*) FROM rosters
  WHERE frequency = 'season' AND season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'weekly_rosters', season, count(*) FROM rosters
  WHERE frequency = 'weekly' AND season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'schedules', season, count(*) FROM games WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'depth_charts', season, count(*) FROM depth_charts WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'injuries', season, count(*) FROM injuries WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'snap_counts', season, count(*) FROM snap_counts WHERE season >= 1999 AND season < 2025 GROUP BY season
UNION ALL SELECT 'teams', CAST(NULL AS INTEGER), count(*) FROM teams
UNION ALL SELECT 'player_ids', CAST(NULL AS INTEGER), count(*) FROM players
UNION ALL SELECT 'draft_picks', CAST(NULL AS INTEGER), count(*) FROM draft_picks
UNION ALL SELECT 'qbr_pro', CAST(NULL AS INTEGER), count(*) FROM qbr_ratings WHERE level = 'pro' AND frequency = 'weekly'
UNION ALL SELECT 'qbr_college', CAST(NULL AS INTEGER), count(*) FROM qbr_ratings
  WHERE level = 'college' AND frequency = 'weekly')
"""

UPDATE_ALL_DATASETS = """
WITH seasonal AS (
  SELECT 'pbp' AS table_name, season FROM plays UNION ALL SELECT 'weekly', season FROM player_weeks
  UNION ALL SELECT 'seasonal', season FROM player_weeks
  UNION ALL SELECT frequency || 'al_rosters', season FROM rosters WHERE frequency = 'season'
  UNION ALL SELECT frequency || '_rosters', season FROM rosters WHERE frequency = 'weekly'
  UNION ALL SELECT 'schedules', season FROM games UNION ALL SELECT 'depth_charts', season FROM depth_charts
  UNION ALL SELECT 'injuries', season FROM injuries UNION ALL SELECT 'snap_counts', season FROM snap_counts),
snapshots AS (
  SELECT 'teams' AS table_name FROM teams UNION ALL SELECT 'player_ids' FROM players
  UNION ALL SELECT 'draft_picks' FROM draft_picks
  UNION ALL SELECT 'qbr_' || level FROM qbr_ratings WHERE level IN ('pro', 'college') AND frequency = 'weekly')
SELECT table_name, season, 1 AS run, count(*) AS n_rows FROM seasonal WHERE season >= 1999 AND season < 2024 GROUP BY ALL
UNION ALL SELECT table_name, season, 2, count(*) FROM seasonal WHERE season >= 2023 AND season < 2025 GROUP BY ALL
UNION ALL SELECT table_name, CAST(NULL AS INTEGER), 2, count(*) FROM snapshots GROUP BY ALL
"""

PLAYER_WEEK_PANEL = """
WITH owner AS (SELECT pfr_id, min(player_id) AS player_id FROM players WHERE pfr_id IS NOT NULL
  GROUP BY pfr_id HAVING count(DISTINCT player_id) = 1),
r AS (SELECT DISTINCT player_id, season, week, team, status FROM rosters WHERE frequency = 'weekly' AND week IS NOT NULL),
i AS (SELECT gsis_id AS player_id, season, week, report_status FROM injuries
  QUALIFY row_number() OVER (PARTITION BY gsis_id, season, week ORDER BY date_modified DESC) = 1),
w AS (SELECT DISTINCT player_id, season, week, CASE WHEN NOT isnan(fantasy_points) THEN fantasy_points END AS fantasy_points
  FROM player_weeks),
s AS (SELECT player_id, season, week, sum(offense_snaps) AS offense_snaps, sum(defense_snaps) AS defense_snaps,
    sum(st_snaps) AS st_snaps
  FROM (SELECT DISTINCT * FROM snap_counts) JOIN owner ON pfr_player_id = pfr_id GROUP BY ALL),
k AS (SELECT player_id, season, week FROM r UNION SELECT player_id, season, week FROM i
  UNION SELECT player_id, season, week FROM w UNION SELECT player_id, season, week FROM s)
SELECT player_id, season, week, team, status AS roster_status, report_status, fantasy_points,
  offense_snaps, defense_snaps, st_snaps
FROM k LEFT JOIN r USING (player_id, season, week) LEFT JOIN i USING (player_id, season, week)
LEFT JOIN w USING (player_id, season, week) LEFT JOIN s USING (player_id, season, week)
"""

TEAM_SEASON_SUMMARY = """
WITH p AS (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1),
g AS (SELECT *, CASE WHEN game_type = 'REG' THEN 'REG' ELSE 'POST' END AS season_type FROM games
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
t AS (SELECT game_id, season, season_type, home_team AS team, home_score AS own, away_score AS other FROM g
  UNION ALL SELECT game_id, season, season_type, away_team, away_score, home_score FROM g),
o AS (SELECT t.season, t.season_type, t.team, count(*) AS n_plays, CAST(sum(yards_gained) AS BIGINT) AS yards,
    avg(epa) FILTER (NOT isnan(epa)) AS epa_mean
  FROM t JOIN p ON p.game_id = t.game_id AND p.posteam = t.team GROUP BY ALL),
r AS (SELECT season, season_type, team, count(*) AS games, count(*) FILTER (own > other) AS wins,
    count(*) FILTER (own < other) AS losses, count(*) FILTER (own = other) AS ties,
    CAST(sum(own) AS BIGINT) AS points_for, CAST(sum(other) AS BIGINT) AS points_against FROM t GROUP BY ALL)
SELECT r.*, coalesce(n_plays, 0) AS n_plays, yards, epa_mean FROM r LEFT JOIN o USING (season, season_type, team)
"""

GAME_DRIVES = """
WITH p AS (SELECT *, CASE WHEN qtr <= 2 THEN 1 WHEN qtr <= 4 THEN 2 ELSE qtr END AS half FROM
  (SELECT * FROM plays QUALIFY row_number() OVER (PARTITION BY game_id, play_id ORDER BY updated_at DESC) = 1)
  WHERE posteam IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(posteam) OVER w = posteam AND lag(half) OVER w = half THEN 0 ELSE 1 END AS begins
  FROM p WINDOW w AS (PARTITION BY game_id ORDER BY play_id)),
d AS (SELECT *, CAST(sum(begins) OVER (PARTITION BY game_id ORDER BY play_id) AS INTEGER) AS drive FROM b)
SELECT game_id, drive, min(posteam) AS posteam, min(play_id) AS first_play_id, max(play_id) AS last_play_id,
  count(*) AS n_plays, arg_min(yardline_100, play_id) FILTER (yardline_100 IS NOT NULL) AS start_yardline,
  CAST(sum(yards_gained) AS BIGINT) AS yards, sum(epa) FILTER (NOT isnan(epa)) AS epa,
  CAST(max(CASE WHEN touchdown = 1 THEN 1 ELSE 0 END) AS INTEGER) AS touchdown
FROM d GROUP BY game_id, drive
"""

RESOLVE_SNAP_PLAYERS = r"""
WITH i AS (SELECT pfr_player_id, count(*) AS n_rows FROM snap_counts GROUP BY 1),
o AS (SELECT pfr_id, count(DISTINCT player_id) AS n, min(player_id) AS player_id FROM players WHERE pfr_id IS NOT NULL GROUP BY 1),
f AS (SELECT DISTINCT s.pfr_player_id, p.player_id FROM snap_counts s JOIN players p ON p.pfr_id IS NULL
  AND lower(trim(regexp_replace(s.player, '\s+', ' ', 'g'))) = lower(trim(regexp_replace(p.full_name, '\s+', ' ', 'g')))
  AND lower(trim(regexp_replace(s.position, '\s+', ' ', 'g'))) = lower(trim(regexp_replace(p.position, '\s+', ' ', 'g')))
  WHERE s.pfr_player_id NOT IN (SELECT pfr_id FROM o)),
m AS (SELECT pfr_player_id, player_id FROM f QUALIFY count(*) OVER (PARTITION BY pfr_player_id) = 1
  AND count(*) OVER (PARTITION BY player_id) = 1)
SELECT i.pfr_player_id, CASE WHEN o.n = 1 THEN o.player_id ELSE m.player_id END AS player_id,
  CASE WHEN o.n = 1 THEN 'id' WHEN m.player_id IS NOT NULL THEN 'name' ELSE 'none' END AS matched_by, n_rows
FROM i LEFT JOIN o ON i.pfr_player_id = o.pfr_id LEFT JOIN m ON i.pfr_player_id = m.pfr_player_id
"""
