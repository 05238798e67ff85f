"""Loader behaviour on small batches built in the tests."""

from datetime import datetime, timezone

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftload import LoadError, Namespace, TableStore, backfill_one_pass, backfill_seasons, full_refresh, load
from driftload.operators import SchemaError
from driftload.sources import DatasetSpec, SelectionError, select_datasets

S1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
S2 = datetime(2025, 2, 1, tzinfo=timezone.utc)


def store_for(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


def drift_batches(spark):
    b1 = spark.createDataFrame([("p1", 2001, 100, "AAA"), ("p2", 2001, 50, "BBB")], "player_id string, season int, yards bigint, team string")
    b2 = spark.createDataFrame(
        [(2002, "p1", 0.5, 120, "AAA"), (2002, "p3", float("nan"), 70, "CCC")],
        "season int, player_id string, rating double, yards bigint, team string",
    )
    b3 = spark.createDataFrame([("p1", 2003, 2.7, 0.25), ("p2", 2003, 2.5, None)], "player_id string, season int, yards double, rating double")
    return [(2001, b1), (2002, b2), (2003, b3)]


EXPECTED_DRIFT = {
    ("p1", 2001, 100, "AAA", None),
    ("p2", 2001, 50, "BBB", None),
    ("p1", 2002, 120, "AAA", 0.5),
    ("p3", 2002, 70, "CCC", None),
    ("p1", 2003, 3, None, 0.25),
    ("p2", 2003, 2, None, None),
}


def rows(df, cols=("player_id", "season", "yards", "team", "rating")):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_schema_drift_season_by_season(spark):
    store = store_for(spark)
    counts = backfill_seasons(store, "stats", drift_batches(spark), S1)
    assert counts == {2001: 2, 2002: 2, 2003: 2}
    t = store.read("stats")
    assert dict(t.dtypes)["yards"] == "bigint"
    assert rows(t) == EXPECTED_DRIFT
    assert t.select("_date_loaded").distinct().count() == 1
    # The staging table holds only the last staged season.
    assert store.read("stats", staging=True).select("season").distinct().collect()[0][0] == 2003


def test_one_pass_equals_season_by_season(spark):
    a, b = store_for(spark), store_for(spark)
    backfill_seasons(a, "stats", drift_batches(spark), S1)
    backfill_one_pass(b, "stats", drift_batches(spark), S1)
    assert dict(a.read("stats").dtypes) == dict(b.read("stats").dtypes)
    assert rows(a.read("stats")) == rows(b.read("stats")) == EXPECTED_DRIFT


def test_rerun_appends_a_second_copy(spark):
    store = store_for(spark)
    backfill_seasons(store, "stats", drift_batches(spark), S1)
    backfill_seasons(store, "stats", drift_batches(spark)[1:2], S2)
    t = store.read("stats")
    assert t.count() == 8
    assert t.where("season = 2002").select("_date_loaded").distinct().count() == 2


def test_refresh_replaces_rows_and_columns(spark):
    store = store_for(spark)
    first = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", "z")], "code string, name string")
    second = spark.createDataFrame([("a", "p"), ("b", "q")], "code string, city string")
    full_refresh(store, "codes", first, S1)
    full_refresh(store, "codes", second, S2)
    t = store.read("codes")
    assert t.count() == 2 and "name" not in t.columns
    assert t.select("_date_loaded").distinct().count() == 1


def test_failed_refresh_keeps_previous_table(spark):
    store = store_for(spark)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "code string, n int")
    full_refresh(store, "codes", first, S1)
    failing = first.withColumn("n", F.raise_error(F.lit("source broke")).cast("int"))
    with pytest.raises(LoadError):
        full_refresh(store, "codes", failing, S2)
    assert store.read("codes").count() == 2


def test_awkward_names_round_trip(spark):
    store = store_for(spark)
    b1 = spark.createDataFrame([(1, 2001)], "id int, season int")
    b2 = spark.createDataFrame([(2, 2002, "o", "w", "t")], "id int, season int, `order` string, `a b.c` string, `x``y` string")
    backfill_seasons(store, "odd", [(2001, b1), (2002, b2)], S1)
    t = store.read("odd")
    assert {"order", "a b.c", "x`y"} <= set(t.columns)
    assert t.where("season = 2002").select("`a b.c`").collect()[0][0] == "w"


def test_case_collision_rejected_before_change(spark):
    store = store_for(spark)
    b1 = spark.createDataFrame([(1, 2001)], "v int, season int")
    backfill_seasons(store, "cc", [(2001, b1)], S1)
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        bad = spark.createDataFrame([(1, 2, 2002)], "v int, V int, season int")
        with pytest.raises(LoadError, match="collide"):
            backfill_seasons(store, "cc", [(2002, bad)], S1)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")
    assert store.read("cc").count() == 1


def test_type_error_rejects_batch_and_leaves_table(spark):
    store = store_for(spark)
    b1 = spark.createDataFrame([(1, 2001)], "n bigint, season int")
    backfill_seasons(store, "te", [(2001, b1)], S1)
    bad = spark.createDataFrame([("x", 2002, 1.0)], "n string, season int, extra double")
    with pytest.raises(LoadError) as err:
        backfill_seasons(store, "te", [(2002, bad)], S1, dataset="te_key")
    assert "te_key" in str(err.value) and "2002" in str(err.value)
    t = store.read("te")
    assert t.count() == 1 and "extra" not in t.columns


def test_empty_batches_shape_the_table(spark):
    store = store_for(spark)
    e1 = spark.createDataFrame([], "id int, season int")
    e2 = spark.createDataFrame([], "id int, season int, extra string")
    full = spark.createDataFrame([(1, 2003)], "id int, season int")
    backfill_seasons(store, "eb", [(2001, e1), (2002, e2), (2003, full)], S1)
    t = store.read("eb")
    assert "extra" in t.columns and t.count() == 1


def catalog_specs():
    return [
        DatasetSpec("stats", "stats", True, order=1),
        DatasetSpec("team_list", "teams", False, order=2),
        DatasetSpec("rating_pro", "rating_pro", False, filters={"level": "pro", "frequency": "weekly"}, order=3),
        DatasetSpec("rating_college", "rating_college", False, filters={"level": "college", "frequency": "weekly"}, order=4),
    ]


def test_selection_rules():
    specs = catalog_specs()
    assert [s.key for s in select_datasets(specs, "team_list")] == ["team_list"]
    assert select_datasets(specs, "team_list", ["team_list"]) == []
    with pytest.raises(SelectionError):
        select_datasets(specs, "teams")
    with pytest.raises(SelectionError):
        select_datasets(specs, "all", ["nope"])


def test_catalog_run_with_variants_and_empty_range(spark):
    """Made-up sources: a seasonal stats table, a team list and one rating source for two variants."""
    ratings = spark.createDataFrame(
        [("p1", "pro", "weekly", 60.0), ("p2", "college", "weekly", 70.0), ("p3", "pro", "season", 80.0)],
        "player_id string, level string, frequency string, score double",
    )
    stats = spark.createDataFrame([("p1", 2001, 100), ("p2", 2002, 50), ("p3", 2003, 70)], "player_id string, season int, yards bigint")
    teams = spark.createDataFrame([("AAA",), ("BBB",)], "code string")
    sources = {"stats": stats, "team_list": teams, "rating_pro": ratings, "rating_college": ratings}
    specs = [
        DatasetSpec(s.key, s.table, s.seasonal, filters=s.filters, order=s.order, reader=(lambda _sp, k=s.key: sources[k]))
        for s in catalog_specs()
    ]
    result = load(spark, specs, Namespace.fresh(spark), years=(2001, 2004), run_ts=S1)
    store = TableStore(spark, result.namespace)
    assert store.tables() == ["rating_college", "rating_pro", "stats", "teams"]
    assert [r.player_id for r in store.read("rating_pro").collect()] == ["p1"]
    assert [r.player_id for r in store.read("rating_college").collect()] == ["p2"]
    report = {r.dataset_key: (r.n_seasons, r.n_rows) for r in result.report(spark).collect()}
    assert report["stats"] == (3, 3)
    empty = load(spark, specs, Namespace.fresh(spark), years=(2001, 2001), run_ts=S1)
    assert TableStore(spark, empty.namespace).tables() == ["rating_college", "rating_pro", "teams"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sets(st.sampled_from(["a", "b", "c", "d"])), min_size=1, max_size=3), st.randoms())
def test_property_columns_union_and_rows_sum(spark, subsets, rnd):
    batches = []
    for i, cols in enumerate(subsets):
        cols = list(cols)
        rnd.shuffle(cols)
        names = ["season"] + cols
        data = [tuple([2001 + i] + [f"{c}{i}{j}" for c in cols]) for j in range(i + 1)]
        batches.append((2001 + i, spark.createDataFrame(data, ", ".join(f"{n} {'int' if n == 'season' else 'string'}" for n in names))))
    a, b = store_for(spark), store_for(spark)
    backfill_seasons(a, "p", batches, S1)
    backfill_one_pass(b, "p", batches, S1)
    expected_cols = {"season", "_date_loaded"} | set().union(*[set(s) for s in subsets])
    ta, tb = a.read("p"), b.read("p")
    assert set(ta.columns) == set(tb.columns) == expected_cols
    assert ta.count() == tb.count() == sum(i + 1 for i in range(len(subsets)))
    cols = sorted(expected_cols)
    assert sorted(map(tuple, ta.select(*cols).collect()), key=str) == sorted(map(tuple, tb.select(*cols).collect()), key=str)


def test_schema_error_is_a_value_error():
    assert issubclass(SchemaError, ValueError)


def test_one_pass_into_existing_table_counts_appended_rows(spark):
    store = store_for(spark)
    batches = drift_batches(spark)
    assert backfill_seasons(store, "stats", batches[:1], S1) == {2001: 2}
    assert backfill_one_pass(store, "stats", batches[1:], S2) == 4
    assert rows(store.read("stats")) == EXPECTED_DRIFT
