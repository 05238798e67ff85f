"""Parts fetched by a function where a table lacks them, and tables moved in from a database."""

from datetime import datetime, timezone

import pytest

from driftload import LoadError, Namespace, TableStore, backfill_seasons
from driftload.plans import fetch_missing
from driftload.sources import read_function_parts

S1, S2 = (datetime(2025, month, 1, tzinfo=timezone.utc) for month in (1, 2))
PUSHDOWN = "spark.sql.python.filterPushdown.enabled"


def new_store(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


def noting(folder):
    """Two rows for each week but week 9; each call leaves a file."""

    def fetch(season, week):
        import uuid

        with open(f"{folder}/{season}-{week}-{uuid.uuid4().hex}", "w"):
            pass
        return [(season, week, n) for n in range(2 * (week != 9))]

    return fetch


def calls(folder):
    return sorted(tuple(map(int, path.name.split("-")[:2])) for path in folder.iterdir())


def test_only_missing_parts_are_fetched(spark, tmp_path):
    store = new_store(spark)
    held = spark.createDataFrame([(2001, 1, 5), (2001, None, 6)], "season int, week int, n int")
    backfill_seasons(store, "t", [(2001, held)], S1)
    due = spark.createDataFrame([(2001, 1), (2001, 2), (2001, 2), (2002, 1), (2002, 9)], "season int, week int")
    schema = held.schema
    assert fetch_missing(store, "t", due, noting(tmp_path), schema, S2) == [(2001, 2), (2002, 1), (2002, 9)]
    assert calls(tmp_path) == [(2001, 2), (2002, 1), (2002, 9)]
    rows = {(r.season, r.week, r.n, r._date_loaded.month) for r in store.read("t").collect()}
    assert rows == {(2001, 1, 5, 1), (2001, None, 6, 1), (2001, 2, 0, 2), (2001, 2, 1, 2), (2002, 1, 0, 2), (2002, 1, 1, 2)}
    # The week that had no rows is asked for again, no other.
    assert fetch_missing(store, "t", due, noting(tmp_path), schema, S2) == [(2002, 9)]
    assert fetch_missing(store, "t", due.where("season = 2001"), noting(tmp_path), schema, S2) == []


def test_a_failed_fetch_adds_nothing(spark):
    store, schema = new_store(spark), "season int, week int, n int"
    backfill_seasons(store, "t", [(2001, spark.createDataFrame([(2001, 1, 5)], schema))], S1)

    def fetch(season, week):
        if week == 3:
            raise OSError("no answer")
        return [(season, week, 0)]

    due = spark.createDataFrame([(2001, 2), (2001, 3)], "season int, week int")
    with pytest.raises(LoadError):
        fetch_missing(store, "t", due, fetch, store.read("t").drop("_date_loaded").schema, S2)
    assert store.read("t").count() == 1


@pytest.mark.parametrize("pushed", ["true", "false"])
def test_filters_reach_the_function(spark, tmp_path, pushed):
    spark.conf.set(PUSHDOWN, pushed)
    try:
        schema = spark.createDataFrame([], "season int, week int, n int").schema
        parts = [(2001, 1), (2001, 2), (2002, 1), (2002, 2)]
        rows = read_function_parts(spark, noting(tmp_path), schema, ["season", "week"], parts)
        assert rows.where("season = 2002 and week in (2, 3) and n > 0").collect() == [(2002, 2, 1)]
        assert calls(tmp_path) == ([(2002, 2)] if pushed == "true" else parts)
        assert read_function_parts(spark, noting(tmp_path), schema, ["season", "week"], []).count() == 0
    finally:
        spark.conf.unset(PUSHDOWN)
