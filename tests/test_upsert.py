"""Keyed upserts: the latest version per key wins, ties keep the stored row, untouched seasons stay as they are."""

from datetime import datetime

from driftload import Namespace, TableStore
from driftload.operators import upsert_latest
from driftload.plans.upsert import upsert_by_key

SCHEMA = "game_id bigint, play_id bigint, season int, yards int, note string, updated_at timestamp"


def t(day):
    return datetime(2024, 1, day)


def frames(spark):
    target = spark.createDataFrame(
        [
            (1, 1, 2001, 5, "kept, no correction", t(1)),
            (1, 2, 2001, 7, "replaced by a later version", t(1)),
            (2, 1, 2002, 3, "tie: stored row stays", t(5)),
            (2, 2, 2002, 9, "newer than the batch row", t(9)),
        ],
        SCHEMA,
    )
    batch = spark.createDataFrame(
        [
            (1, 2, 2001, 8, "second version", t(2)),
            (1, 2, 2001, 11, "third version", t(3)),
            (1, 2, 2001, 11, "third version", t(3)),  # an exact repeat
            (2, 1, 2002, 4, "same time as stored", t(5)),
            (2, 2, 2002, 1, "older than stored", t(4)),
            (3, 1, 2003, 2, "new key", t(1)),
        ],
        SCHEMA,
    )
    return target, batch


EXPECTED = {
    (1, 1, 5, "kept, no correction"),
    (1, 2, 11, "third version"),
    (2, 1, 3, "tie: stored row stays"),
    (2, 2, 9, "newer than the batch row"),
    (3, 1, 2, "new key"),
}


def test_upsert_latest_keeps_the_latest_version(spark):
    target, batch = frames(spark)
    out = upsert_latest(target, batch, ("game_id", "play_id"), "updated_at")
    assert out.columns == target.columns
    assert {(r.game_id, r.play_id, r.yards, r.note) for r in out.collect()} == EXPECTED


def test_reapplying_a_batch_changes_nothing(spark):
    target, batch = frames(spark)
    once = upsert_latest(target, batch, ("game_id", "play_id"), "updated_at")
    twice = upsert_latest(once, batch, ("game_id", "play_id"), "updated_at")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_upsert_by_key_rewrites_only_touched_seasons(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    target, batch = frames(spark)
    store.create_seasonal("plays", target, "season")
    only_2001 = batch.where("season = 2001")
    assert upsert_by_key(store, "plays", only_2001, ("game_id", "play_id"), "updated_at") == [2001]
    got = {(r.game_id, r.play_id, r.yards) for r in store.read("plays").collect()}
    assert got == {(1, 1, 5), (1, 2, 11), (2, 1, 3), (2, 2, 9)}
    assert upsert_by_key(store, "plays", batch, ("game_id", "play_id"), "updated_at") == [2001, 2002, 2003]
    rows = store.read("plays").collect()
    assert {(r.game_id, r.play_id, r.yards, r.note) for r in rows} == EXPECTED
    assert len(rows) == len(EXPECTED)


def test_null_and_repeated_keys_and_missing_seasons(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    keys = ("game_id", "play_id")
    first = spark.createDataFrame(
        [(1, 1, 2001, 1, "old", t(1)), (1, 1, 2001, 2, "new", t(2)), (None, 1, None, 3, "no game", t(1)), (9, 9, None, 4, "no season", t(1))],
        SCHEMA,
    )
    assert upsert_by_key(store, "plays", first, keys, "updated_at") == [2001, None]
    assert {r.note for r in store.read("plays").collect()} == {"new", "no game", "no season"}
    second = spark.createDataFrame([(None, 1, None, 5, "no game, later", t(3))], SCHEMA)
    assert upsert_by_key(store, "plays", second, keys, "updated_at") == [None]
    assert sorted(r.note for r in store.read("plays").collect()) == ["new", "no game, later", "no season"]

    repeated = spark.createDataFrame([(1, 1, 2001, 1, "a", t(1)), (1, 1, 2001, 1, "b", t(2))], SCHEMA)
    assert [r.note for r in upsert_latest(repeated, second.limit(0), keys, "updated_at").collect()] == ["b"]
