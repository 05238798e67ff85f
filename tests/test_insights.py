"""Questions across the football tables, against reference SQL and counts of each reference by itself."""

import pytest

from driftload import Namespace
from driftload.football import expected_sql as sql
from driftload.football import insights
from oracle import duck, rows_equal


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("name", ["player_week_panel", "team_season_summary", "game_drives", "resolve_snap_players"])
def test_matches_reference_sql(spark, request, name, folder):
    source_dir = request.getfixturevalue(folder)
    ok, msg = rows_equal(getattr(insights, name)(spark, source_dir), duck(source_dir), getattr(sql, name.upper()))
    assert ok, msg


def test_snap_counts_without_one_player_go_to_a_side_table(spark, sf_small):
    target = Namespace.fresh(spark)
    insights.player_week_panel(spark, sf_small, target)
    aside = spark.table(f"{target.name}.{insights.UNMATCHED_SNAPS}")
    expected = """SELECT * FROM snap_counts WHERE pfr_player_id NOT IN
        (SELECT pfr_id FROM players WHERE pfr_id IS NOT NULL GROUP BY pfr_id HAVING count(*) = 1)"""
    ok, msg = rows_equal(aside, duck(sf_small), expected)
    assert ok, msg


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_broken_references_are_counted(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    con = duck(source_dir)
    rows = insights.broken_references(spark, source_dir).collect()
    assert len(rows) == sum(len(c) for tables in insights.REFERENCES.values() for c in tables.values())
    for table, column, target, target_column, *counts in rows:
        lacking = f"{column} NOT IN (SELECT {target_column} FROM {target} WHERE {target_column} IS NOT NULL)"
        only = "WHERE level = 'pro'" if table == "qbr_ratings" else ""
        expected = con.sql(
            f"SELECT count({column}), count({column}) FILTER ({lacking}), count(DISTINCT {column}) FILTER ({lacking}) FROM {table} {only}"
        ).fetchall()[0]
        assert tuple(counts) == expected, (table, column)
