"""What loads remember: versions of snapshot rows, seasons that brought columns, revisions of streamed rows."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from driftload import LoadError, Namespace, TableStore, backfill_one_pass, backfill_seasons, reopen_namespace
from driftload.operators.latest import latest_by_key
from driftload.plans.history import refresh_with_history
from driftload.streaming import checkpoint_path, source_stream, stream_append, stream_latest_counted

MONTHS = [datetime(2024, month, 1, tzinfo=timezone.utc) for month in range(1, 6)]


def new_store(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


def test_history_keeps_every_version_with_its_period(spark):
    store = new_store(spark)
    deliveries = [
        [("a", "x"), ("b", None), ("c", "k")],
        [("a", "X"), ("b", None), ("b", None)],  # text compares exactly; repeats count once
        [("a", "X"), ("b", None)],  # nothing changed
        [("a", "x"), ("c", "k")],  # an old value and an absent row come back
    ]
    for stamp, rows in zip(MONTHS, deliveries):
        for _ in range(2):  # the same delivery again changes nothing
            refresh_with_history(store, "t", spark.createDataFrame(rows, "id string, v string"), stamp)
    history = store.read("t_history")
    assert history.columns == ["id", "v", "valid_from", "valid_to"]
    got = {(r.id, r.v, r.a, r.b) for r in history.select("id", "v", F.month("valid_from").alias("a"), F.month("valid_to").alias("b")).collect()}
    assert got == {("a", "x", 1, 2), ("a", "X", 2, 4), ("a", "x", 4, None), ("b", None, 1, 4), ("c", "k", 1, 2), ("c", "k", 4, None)}
    assert history.count() == 6
    assert sorted(r.id for r in store.read("t").collect()) == ["a", "c"]


def test_history_follows_columns_and_survives_a_failed_refresh(spark):
    store = new_store(spark)
    refresh_with_history(store, "t", spark.createDataFrame([(1,)], "id int"), MONTHS[0])
    refresh_with_history(store, "t", spark.createDataFrame([(1, None), (2, "n")], "id int, note string"), MONTHS[1])
    broken = spark.range(1).select(F.raise_error(F.lit("source failed")).cast("int").alias("id"))
    with pytest.raises(LoadError):
        refresh_with_history(store, "t", broken, MONTHS[2])
    assert sorted((r.id, r.note, r.valid_to) for r in store.read("t_history").collect()) == [(1, None, None), (2, "n", None)]
    refresh_with_history(store, "t", spark.createDataFrame([], "id int, note string"), MONTHS[3])
    assert store.read("t_history").where("valid_to IS NULL").isEmpty()


@pytest.mark.parametrize("one_pass", [False, True])
def test_tables_remember_which_season_brought_a_column(spark, one_pass):
    store = new_store(spark)
    batches = [
        (2001, spark.createDataFrame([(1, 2001)], "id int, season int")),
        (2002, spark.createDataFrame([], "id int, season int, note string")),
        (2003, spark.createDataFrame([(2.0, 2003, 1.5)], "id double, season int, score double")),
    ]
    (backfill_one_pass if one_pass else backfill_seasons)(store, "t", batches, MONTHS[0])
    later = f"{store.ns.name}_later"
    reopen_namespace(spark, later, store.database_path(store.ns.name))
    history = TableStore(spark, Namespace(later)).column_history()
    assert {tuple(r) for r in history.collect()} == {
        ("t", "id", "INT", 2001),
        ("t", "season", "INT", 2001),
        ("t", "_date_loaded", "TIMESTAMP", 2001),
        ("t", "note", "STRING", 2002),
        ("t", "score", "DOUBLE", 2003),
    }


def test_a_counted_stream_survives_restarts_and_repeated_increments(spark, tmp_path):
    store, files = new_store(spark), f"{tmp_path}/reports"
    schema = "id string, season int, at int, status string"
    arrivals = [
        [("a", 2001, 5, "out"), ("b", 2001, 1, None)],
        [("a", 2001, 3, "late"), (None, 2002, 1, "none")],
        [("b", 2001, 2, "Out "), ("a", 2001, 9, None), ("c", None, 1, "x")],
        [("a", 2001, 4, "later still"), ("c", None, 2, "y")],
    ]

    def run():
        stream = source_stream(spark, files, max_files_per_trigger=1)
        stream_latest_counted(stream, store, "t", ("id", "season"), "at", "n").awaitTermination()

    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(files)
        if i != 1:  # two files arrive between the first two runs
            run()
    forget_last_commit(checkpoint_path(store, "t", "latest"))
    run()
    expected = latest_by_key(spark.read.parquet(files), ("id", "season"), "at", "n")
    key = lambda row: str(row)
    assert sorted(map(tuple, store.read("t").collect()), key=key) == sorted(map(tuple, expected.collect()), key=key)
    assert {r.id: r.n for r in expected.collect()} == {"a": 4, "b": 2, "c": 2, None: 1}


def forget_last_commit(checkpoint):
    """As after a stop just before the end of the last increment."""
    commits = checkpoint.removeprefix("file:") + "/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(f"{commits}/{last}")
    os.remove(f"{commits}/.{last}.crc")


def test_streams_and_season_loads_fill_one_table(spark, tmp_path):
    store = new_store(spark)
    backfill_seasons(store, "t", [(2000, spark.createDataFrame([(2000, 1)], "season int, id int"))], MONTHS[0])
    for season in (2001, 2002):
        spark.createDataFrame([(season, season + 1)], "season int, id int").write.mode("append").parquet(f"{tmp_path}/in")
        stream = source_stream(spark, f"{tmp_path}/in")
        stream_append(stream, store, "t", MONTHS[1]).awaitTermination()
    forget_last_commit(checkpoint_path(store, "t", "append"))
    stream_append(stream, store, "t", MONTHS[1]).awaitTermination()
    spark.sql(f"DROP TABLE {store.fq('t')}")
    assert store.reopen() == ["t"]
    backfill_seasons(store, "t", [(2002, spark.createDataFrame([(2002, 5, "x")], "season int, id int, more string"))], MONTHS[2])
    got = sorted((r.season, r.id, r._date_loaded.month) for r in store.read("t").collect())
    months = [m.month for m in MONTHS]
    assert got == [(2000, 1, months[0]), (2001, 2002, months[1]), (2002, 5, months[2]), (2002, 2003, months[1])]


def test_a_row_without_a_time_is_the_earliest(spark):
    rows = spark.createDataFrame([(1, None, "only"), (2, None, "old"), (2, 1, "new")], "id int, at int, v string")
    assert sorted(r.v for r in latest_by_key(rows, ["id"], "at").collect()) == ["new", "only"]
