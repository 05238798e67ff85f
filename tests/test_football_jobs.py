"""Football jobs compared with their reference SQL, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from driftload.football import expected_sql as sql
from driftload.football import jobs
from oracle import duck, rows_equal

CHECKED = {
    "catalog_scan": sql.CATALOG_SCAN,
    "catalog_selection": sql.CATALOG_SELECTION,
    "season_range_scan": sql.SEASON_RANGE_SCAN,
    "snapshot_scan": sql.SNAPSHOT_SCAN,
    "variant_selection": sql.VARIANT_SELECTION,
    "downcast_floats": sql.DOWNCAST_FLOATS,
    "dedupe_exact_rows": sql.DEDUPE_EXACT_ROWS,
    "plays_latest_version": sql.PLAYS_LATEST_VERSION,
    "injuries_latest_status": sql.INJURIES_LATEST_STATUS,
    "seasonal_player_totals": sql.SEASONAL_PLAYER_TOTALS,
    "replace_table": sql.REPLACE_TABLE,
    "load_empty_year_range": sql.LOAD_EMPTY_YEAR_RANGE,
}
SLOW = {
    "load_reconciliation": sql.LOAD_RECONCILIATION,
    "reopen_loaded_tables": sql.REOPEN_LOADED_TABLES,
    "load_catalog_to_jdbc": sql.LOAD_CATALOG_TO_JDBC,
}


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql(spark, sf_small, name):
    ok, msg = rows_equal(getattr(jobs, name)(spark, sf_small), duck(sf_small), CHECKED[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(CHECKED))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    ok, msg = rows_equal(getattr(jobs, name)(spark, odd_dir), duck(odd_dir), CHECKED[name])
    assert ok, msg


@pytest.mark.parametrize("name", sorted(SLOW))
def test_catalog_runs_match_reference_sql(spark, sf_small, name):
    ok, msg = rows_equal(getattr(jobs, name)(spark, sf_small), duck(sf_small), SLOW[name])
    assert ok, msg


def test_a_later_catalog_run_matches_reference_sql(spark, odd_dir):
    updated = jobs.update_all_datasets(spark, odd_dir, first=(2021, 2024))
    expected = f"SELECT * FROM ({sql.UPDATE_ALL_DATASETS}) WHERE run = 2 OR season >= 2021"
    ok, msg = rows_equal(updated, duck(odd_dir), expected)
    assert ok, msg


def test_load_pbp_keeps_every_row_and_one_stamp(spark, sf_small):
    pbp = jobs.load_pbp(spark, sf_small)
    plays = jobs.source(spark, sf_small, "plays")
    assert pbp.count() == plays.count()
    assert pbp.select("_date_loaded").distinct().count() == 1
    assert pbp.where(F.isnan("epa")).count() == 0
    assert pbp.where(F.col("epa").isNull()).count() == plays.where(F.col("epa").isNull() | F.isnan("epa")).count()
    assert dict(pbp.dtypes)["epa"] == "double"


def test_loaded_season_scan_prunes_partitions(spark, sf_small):
    df = jobs.loaded_season_scan(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "season" in plan
    expected = jobs.source(spark, sf_small, "plays").where("season >= 2010 AND season < 2013").count()
    assert df.count() == expected


def test_season_scan_pushes_the_season_predicate(spark, sf_small):
    plan = jobs.season_range_scan(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(season), EqualTo(season,2003)]" in plan


def test_stream_jobs_match_batch_results(spark, sf_small):
    appended = jobs.stream_season_append(spark, sf_small)
    assert appended.count() == jobs.source(spark, sf_small, "plays").count()
    latest = jobs.stream_plays_latest(spark, sf_small)
    ok, msg = rows_equal(latest, duck(sf_small), sql.PLAYS_LATEST_VERSION)
    assert ok, msg
    reports = jobs.stream_injuries_latest(spark, sf_small)
    ok, msg = rows_equal(reports, duck(sf_small), sql.INJURIES_LATEST_STATUS)
    assert ok, msg


def test_approx_profile_within_five_percent(spark, sf_small):
    approx = jobs.approx_column_profile(spark, sf_small)
    pbp = jobs.source(spark, sf_small, "plays")
    exact = {
        (r.season, c): r[c]
        for c in ("play_desc", "game_id", "posteam")
        for r in pbp.groupBy("season").agg(F.countDistinct(c).alias(c)).collect()
    }
    got = {(r.season, r.column_name): r.approx_distinct for r in approx.collect()}
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v + 1e-9, (k, got[k], v)


def test_null_profile_counts(spark, sf_small):
    prof = jobs.column_null_profile(spark, sf_small)
    plays = jobs.source(spark, sf_small, "plays")
    expected = plays.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("epa").isNull() | F.isnan("epa")).alias("e"))
    want = {r.season: (r.n, r.e) for r in expected.collect()}
    got = {r.season: (r.n_rows, r.n_null) for r in prof.where("column_name = 'epa'").collect()}
    assert got == want
    stamp = prof.where("column_name = '_date_loaded'").agg(F.sum("n_null")).collect()[0][0]
    assert stamp == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_one_pass_load_equals_season_by_season(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    stamp = jobs.run_timestamp(None)
    seasonal = jobs.load_pbp(spark, source_dir, run_ts=stamp)
    one_pass = jobs.load_one_pass(spark, source_dir, jobs.PLAYS, run_ts=stamp)
    assert one_pass.schema == seasonal.schema
    assert one_pass.exceptAll(seasonal).count() == 0
    assert seasonal.exceptAll(one_pass).count() == 0
