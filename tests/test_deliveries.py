"""Seasons delivered apart, types that a table decides, later sessions, and loads that fail."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftload import DatasetSpec, Namespace, TableStore, backfill_one_pass, backfill_seasons, load
from driftload.operators.schema import SchemaError
from driftload.sources.function_source import read_function_source

S1 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def new_store(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


def test_each_season_is_read_with_its_own_columns_and_types(spark, tmp_path):
    spark.createDataFrame([(1, 2001, 5)], "id int, season int, yards int").write.parquet(f"{tmp_path}/2001")
    spark.createDataFrame([(2, 2002, 2.5, "x")], "id int, season int, yards double, note string").write.parquet(f"{tmp_path}/2002")
    spark.createDataFrame([(2003, 3)], "season int, id int").write.parquet(f"{tmp_path}/2003")
    spec = DatasetSpec("stats", "stats", True, season_path=f"{tmp_path}/{{season}}")
    namespace = Namespace.fresh(spark)
    load(spark, [spec], namespace, (2001, 2004), run_ts=S1)
    table = TableStore(spark, namespace).read("stats")
    assert dict(table.dtypes)["yards"] == "int"
    assert sorted(tuple(r) for r in table.select("id", "season", "yards", F.coalesce("note", F.lit("-"))).collect()) == [
        (1, 2001, 5, "-"), (2, 2002, 2, "x"), (3, 2003, None, "-"),
    ]


def test_a_later_session_appends_to_the_tables_it_finds(spark, tmp_path):
    spark.createDataFrame([(1, 2001), (2, 2002)], "id int, season int").write.parquet(f"{tmp_path}/source")
    spec = DatasetSpec("stats", "stats", True, path=f"{tmp_path}/source")
    namespace = Namespace.fresh(spark)
    load(spark, [spec], namespace, (2001, 2002), run_ts=S1)
    # What a new session knows: the storage, but no table.
    spark.sql(f"DROP TABLE {TableStore(spark, namespace).fq('stats')}")
    load(spark, [spec], namespace, (2002, 2003), run_ts=S1)
    assert sorted(r.id for r in TableStore(spark, namespace).read("stats").collect()) == [1, 2]


@pytest.mark.parametrize("how", ["staged", "unstaged", "one pass"])
def test_untyped_and_nested_columns_take_the_types_of_the_table(spark, how):
    first = spark.sql("select 2001 as season, 1 as n, array(1, 2) as list")
    second = spark.sql("select 2002 as season, null as n, array(3, cast(null as int)) as list")
    store, batches = new_store(spark), [(2001, first), (2002, second)]
    if how == "one pass":
        backfill_one_pass(store, "t", batches, S1)
    else:
        backfill_seasons(store, "t", batches, S1, stage=how == "staged")
    rows = store.read("t").orderBy("season").collect()
    assert [(r.n, r.list) for r in rows] == [(1, [1, 2]), (None, [3, None])]
    assert dict(store.read("t").dtypes)["n"] == "int"


def test_replacing_a_season_refuses_rows_of_others(spark):
    store = new_store(spark)
    store.create_seasonal("t", spark.createDataFrame([(1, 2001), (2, 2002)], "id int, season int"), "season")
    with pytest.raises(SchemaError):
        store.replace_season("t", "season", 2001, spark.createDataFrame([(3, 2002)], "id int, season int"))
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]


def failing(spark):
    rows = spark.range(2000).select(F.col("id").cast("int").alias("id"), F.lit(2002).alias("season"))
    return rows.where(F.when(F.col("id") == 1999, F.raise_error(F.lit("source failed")).cast("boolean")).otherwise(True))


def test_a_function_source_fetches_each_season_once(spark, tmp_path):
    calls = str(tmp_path)

    def fetch(season):
        import uuid

        open(f"{calls}/{season}-{uuid.uuid4()}", "w").close()
        return [(season, season)]

    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("season", T.IntegerType())])
    spec = DatasetSpec(
        "stats", "stats", True, season_reader=lambda spark, season: read_function_source(spark, fetch, schema, (season, season + 1))
    )
    result = load(spark, [spec], Namespace.fresh(spark), (2001, 2006), run_ts=S1)
    assert result.loads[0].rows == 5
    assert sorted(name[:4] for name in os.listdir(calls)) == ["2001", "2002", "2003", "2004", "2005"]
