"""Seasons are written once and published whole: splits, replacements that stop midway, failed and resumed runs, syncs."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from driftload import LoadError, Namespace, TableStore, load, reopen_namespace
from driftload.plans.rejects import backfill_with_rejects
from driftload.plans.sync import sync_seasons
from driftload.plans.upsert import apply_changes, upsert_by_key
from driftload.sinks.storage import Storage
from driftload.sources import DatasetSpec

S1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
S2 = datetime(2025, 2, 1, tzinfo=timezone.utc)


def store_for(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


def reopened(store):
    """The namespace as a later session finds it."""
    later = Namespace(f"{store.ns.name}_later{len(store.spark.catalog.listDatabases())}", store.ns.location)
    reopen_namespace(store.spark, later.name, store.database_path(store.ns.name))
    return TableStore(store.spark, later)


def counted_source(spark, seen):
    """26 seasons of made-up rows, not sorted by season, that count how often they are read."""

    def note(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(0, 5200, 1, 4).select("id", (F.col("id") % 26 + 1999).cast("int").alias("season"))
    return rows.mapInArrow(note, rows.schema)


def test_a_season_load_reads_its_source_once(spark):
    seen = spark.sparkContext.accumulator(0)
    spec = DatasetSpec("numbers", "numbers", True, reader=lambda spark: counted_source(spark, seen))
    result = load(spark, [spec], Namespace.fresh(spark), run_ts=S1)
    store = TableStore(spark, result.namespace)
    assert seen.value == 5200 and result.loads[0].rows_by_season == dict.fromkeys(range(1999, 2025), 200)
    assert store.read("numbers").count() == 5200 and list(store.record("numbers")["loads"]) == [str(y) for y in range(1999, 2025)]
    assert {r.season for r in store.read("numbers", staging=True).select("season").distinct().collect()} == {2024}
    load(spark, [spec], result.namespace, (2023, 2025), run_ts=S2)
    again = store.read("numbers").where("season >= 2022").groupBy("season", "_date_loaded").count()
    assert sorted((r.season, r["count"]) for r in again.collect()) == [(2022, 200), (2023, 200), (2023, 200), (2024, 200), (2024, 200)]
    assert reopened(store).read("numbers").count() == 5600


class Stops:
    """Lets so many storage and catalog steps pass, then stops the run."""

    def __init__(self, monkeypatch, steps):
        self.left = steps
        for owner, name in [(Storage, "write"), (Storage, "remove"), (Storage, "move_files"), (SparkSession, "sql")]:
            monkeypatch.setattr(owner, name, self.counting(getattr(owner, name)))

    def counting(self, method):
        def step(*args, **kwargs):
            if self.left == 0:
                raise KeyboardInterrupt("stopped")
            self.left -= 1
            return method(*args, **kwargs)

        return step


@pytest.mark.parametrize("replace", [True, False])
def test_a_stop_at_any_step_leaves_seasons_whole(spark, replace):
    old = spark.createDataFrame([(i, 2001 + i % 2) for i in range(10)], "id int, season int")
    new = spark.createDataFrame([(100 + i, 2001, "x") for i in range(7)], "id int, season int, extra string")
    before = {i for i in range(10)}
    after = {i for i in range(10) if i % 2 or not replace} | {100 + i for i in range(7)}
    ids = lambda store: sorted(r.id for r in store.read("t").select("id").collect())
    outcomes, steps = set(), 0
    while True:
        store = store_for(spark)
        store.create_seasonal("t", old, "season", stamp=S1)
        with pytest.MonkeyPatch.context() as patch:
            stops = Stops(patch, steps)
            try:
                store.replace_season("t", "season", 2001, new) if replace else store.append_evolving("t", new, 2001, stamp=S2)
                finished = stops.left > 0
            except KeyboardInterrupt:
                finished = False
        found = ids(reopened(store))
        assert found in (sorted(before), sorted(after)), steps
        if replace:  # readers of the running session see whole seasons too
            assert ids(store) in (sorted(before), sorted(after)), steps
        outcomes.add(len(found))
        if finished:
            break
        steps += 1
    assert outcomes == {len(before), len(after)} and steps > 5


def faulty_specs(broken):
    """Four made-up datasets; the source of the third fails in 2003 while ``broken`` is not empty."""

    def rows(spark, name):
        df = spark.createDataFrame([(name, y) for y in range(2001, 2005)], "name string, season int")
        fail = F.raise_error(F.lit("source broke")).cast("string")
        return df.withColumn("name", F.when(F.col("season") == 2003, fail).otherwise(F.col("name"))) if name == "c" and broken else df

    return [DatasetSpec(n, n, n != "b", order=i, reader=lambda spark, n=n: rows(spark, n)) for i, n in enumerate("abcd")]


def test_a_resumed_run_loads_only_what_is_left(spark):
    broken, namespace = ["c"], Namespace.fresh(spark)
    with pytest.raises(LoadError) as error:
        load(spark, faulty_specs(broken), namespace, (2001, 2005), run_ts=S1)
    assert (error.value.dataset, error.value.season) == ("c", 2003)
    store = TableStore(spark, namespace)
    assert store.tables() == ["a", "b", "c"] and store.read("c").count() == 2
    broken.clear()
    later = reopened(store)
    result = load(spark, faulty_specs(broken), later.ns, (2001, 2005), run_ts=S2, resume=True)
    assert {l.spec.key: l.rows for l in result.loads} == {"c": 2, "d": 4}
    stamps = lambda t: sorted((r.season, r._date_loaded.month) for r in later.read(t).collect())
    assert stamps("a") == [(y, 1) for y in range(2001, 2005)] and stamps("c") == [(2001, 1), (2002, 1), (2003, 2), (2004, 2)]
    # The last run ended, so resuming now is a new load.
    assert load(spark, faulty_specs(broken), later.ns, (2001, 2005), resume=True, pick="a").loads[0].rows == 4


def test_sync_replaces_only_seasons_whose_content_differs(spark):
    store, schema = store_for(spark), "id int, season int, v double, t string"
    first = [(1, 2001, 1.0, "a"), (2, 2001, None, "b"), (3, 2002, 0.0, None), (4, 2003, 4.0, "d"), (5, None, 5.0, "e")]
    second = [(2, 2001, float("nan"), "b"), (1, 2001, 1.0, "a"), (3, 2002, -0.0, None), (4, 2003, 4.0, "D"), (5, None, 5.0, "e"), (6, 2004, 6.0, "f")]
    assert sync_seasons(store, "t", spark.createDataFrame(first, schema), S1) == [2001, 2002, 2003, None]
    delivery = spark.createDataFrame(second, schema)
    held = store.record("t")["seasons"]
    assert sync_seasons(store, "t", delivery, S2) == [2003, 2004]
    assert {k: v for k, v in store.record("t")["seasons"].items() if k in ("2001", "2002")} == {k: held[k] for k in ("2001", "2002")}
    assert sorted((r.id, r.t, r._date_loaded.month) for r in store.read("t").where("season >= 2003").collect()) == [(4, "D", 2), (6, "f", 2)]
    assert sync_seasons(store, "t", delivery, S2) == []
    assert sync_seasons(store, "t", delivery.where("season > 2001"), S2) == [2001, None]
    assert store.read("t").count() == 3


def test_swapped_values_change_a_season(spark):
    store, schema = store_for(spark), "a string, b string, season int"
    sync_seasons(store, "t", spark.createDataFrame([("x", None, 2001), ("y", None, 2001)], schema), S1)
    assert sync_seasons(store, "t", spark.createDataFrame([(None, "x", 2001), ("y", None, 2001)], schema), S2) == [2001]


def test_a_key_that_changes_season_moves(spark):
    store = store_for(spark)
    row = lambda *values: spark.createDataFrame([values], "id int, season int, day int")
    upsert_by_key(store, "t", row(1, 2001, 1).union(row(2, 2001, 1)), ["id"], "day")
    assert upsert_by_key(store, "t", row(1, 2002, 2), ["id"], "day") == [2001, 2002]
    assert sorted(map(tuple, store.read("t").collect())) == [(1, 2002, 2), (2, 2001, 1)]


def test_a_feed_of_changes_can_be_applied_again(spark):
    store = store_for(spark)
    store.create_seasonal("t", spark.createDataFrame([(1, 2001, "a"), (2, 2001, "b"), (3, 2002, "c")], "id int, season int, v string"), "season")
    feed = spark.createDataFrame([(1, 2002, "moved", False), (2, None, None, True), (9, None, None, True), (4, 2003, "new", None)], "id int, season int, v string, deleted boolean")
    for _ in range(2):
        apply_changes(store, "t", feed, ["id"])
        assert sorted(map(tuple, store.read("t").collect())) == [(1, 2002, "moved"), (3, 2002, "c"), (4, 2003, "new")]


def test_rows_that_do_not_fit_go_aside(spark):
    store = store_for(spark)
    first = spark.createDataFrame([("a", 2001, 1, 1.0)], "name string, season int, n int, x float")
    second = spark.createDataFrame(
        [("b", 2002, "7", 2.0), ("c", 2002, "none", 3.0), ("d", 2002, "3000000000", 1e300), ("e", 2002, None, None)],
        "name string, season int, n string, x double",
    )
    counts = backfill_with_rejects(store, "t", [(2001, first), (2002, second.where("x is null or x < 1e99 or n is null")), (2003, second.where("name = 'none'"))], S1)
    assert counts == {2001: (1, 0), 2002: (2, 1), 2003: (0, 0)}
    assert sorted((r.name, r.n) for r in store.read("t").collect()) == [("a", 1), ("b", 7), ("e", None)]
    (aside,) = store.read("t_rejects").collect()
    assert (aside.name, aside.n, aside.bad_columns, aside.bad_values, aside._date_loaded is not None) == ("c", "none", ["n"], ["none"], True)


def test_a_value_too_large_for_float_stops_the_load(spark):
    store = store_for(spark)
    store.create_seasonal("t", spark.createDataFrame([(1.0, 2001)], "x float, season int"), "season")
    store.append_evolving("t", spark.createDataFrame([(float("inf"), 2002), (2.5, 2002), (None, 2002)], "x double, season int"))
    with pytest.raises(Exception, match="out of range"):
        store.append_evolving("t", spark.createDataFrame([(1e300, 2003)], "x double, season int"))
    assert store.read("t").count() == 4
