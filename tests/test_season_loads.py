"""Season backfills hold the source's rows of the seasons asked for, with NaN stored as NULL."""

import pytest
from pyspark.sql import functions as F

from driftload.football import jobs

SOURCES = {
    "load_weekly": ("player_weeks", "true"),
    "load_schedules": ("games", "true"),
    "load_injuries": ("injuries", "true"),
    "load_snap_counts": ("snap_counts", "true"),
    "load_weekly_rosters": ("rosters", "frequency = 'weekly'"),
    "load_seasonal_rosters": ("rosters", "frequency = 'season'"),
    "load_depth_charts": ("depth_charts", "true"),
}


@pytest.mark.parametrize("name", sorted(SOURCES))
def test_load_equals_its_source(spark, odd_dir, name):
    source, rows = SOURCES[name]
    table = getattr(jobs, name)(spark, odd_dir, years=(2011, 2014)).drop("_date_loaded")
    expected = jobs.source(spark, odd_dir, source).where(rows).where("season >= 2011 AND season < 2014")
    doubles = {c: F.when(~F.isnan(c), F.col(c)) for c, kind in expected.dtypes if kind == "double"}
    expected = expected.withColumns(doubles) if doubles else expected
    loaded = table.select([F.col(f"`{c}`").cast(kind) for c, kind in expected.dtypes])
    if any(kind == "float" for _, kind in table.dtypes):  # stored as single precision
        expected = expected.select([F.col(c).cast(k).cast(expected.schema[c].dataType).alias(c) for c, k in table.select(expected.columns).dtypes])
    assert expected.count() == loaded.count()
    assert expected.exceptAll(loaded).isEmpty()
