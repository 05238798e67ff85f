"""Nested columns whose inner fields come, go and change type between batches."""

from datetime import datetime, timezone

import pytest

from driftload import LoadError, Namespace, TableStore, backfill_one_pass, backfill_seasons
from driftload.sinks.tables import reopen_namespace

S1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
FIRST = """select 2001 season, named_struct('a', 1, 'b', 'x') s, array(named_struct('p', 1)) l, map('k', named_struct('v', 1)) m
union all select 2001, null, null, null"""
SECOND = """select 2002 season, named_struct('C', named_struct('d', 2.5D), 'A', 7L) s,
array(named_struct('q', null, 'p', 2L), null) l, map('k', named_struct('v', 2, 'w', 3)) m"""
THIRD = "select 2003 season, named_struct('c', named_struct('e', true)) s, cast(array() as array<struct<p: int>>) l, null m"


def new_store(spark):
    store = TableStore(spark, Namespace.fresh(spark))
    store.ensure_namespaces()
    return store


@pytest.mark.parametrize("one_pass", [False, True])
def test_inner_fields_join_the_table(spark, one_pass):
    store, batches = new_store(spark), [(2001, spark.sql(FIRST)), (2002, spark.sql(SECOND)), (2003, spark.sql(THIRD))]
    (backfill_one_pass if one_pass else backfill_seasons)(store, "t", batches, S1)
    table = store.read("t")
    assert dict(table.dtypes)["s"] == "struct<a:int,b:string,C:struct<d:double,e:boolean>>"
    assert dict(table.dtypes)["l"] == "array<struct<p:int,q:string>>"
    assert dict(table.dtypes)["m"] == "map<string,struct<v:int,w:int>>"
    rows = [r.asDict(recursive=True) for r in table.orderBy("season", "s.a").drop("_date_loaded").collect()]
    assert rows == [
        {"season": 2001, "s": None, "l": None, "m": None},
        {"season": 2001, "s": {"a": 1, "b": "x", "C": None}, "l": [{"p": 1, "q": None}], "m": {"k": {"v": 1, "w": None}}},
        {"season": 2002, "s": {"a": 7, "b": None, "C": {"d": 2.5, "e": None}}, "l": [{"p": 2, "q": None}, None], "m": {"k": {"v": 2, "w": 3}}},
        {"season": 2003, "s": {"a": None, "b": None, "C": {"d": None, "e": True}}, "l": [], "m": None},
    ]


def test_a_later_session_finds_the_wider_type(spark):
    store = new_store(spark)
    backfill_seasons(store, "t", [(2001, spark.sql(FIRST)), (2002, spark.sql(SECOND))], S1)
    name = f"{store.ns.name}_again"
    reopen_namespace(spark, name, store.database_path(store.ns.name))
    assert spark.table(f"{name}.t").dtypes[0] == ("s", "struct<a:int,b:string,C:struct<d:double>>")
    assert spark.table(f"{name}.t").where("s.C.d = 2.5").count() == 1


@pytest.mark.parametrize(
    "batch",
    [
        "select 2002 season, named_struct('a', 'text') s",  # no text in a number
        "select 2002 season, 5 s",
        "select 2002 season, named_struct('a', 3000000000L) s",  # out of range
        "select 2002 season, named_struct('n', 1, 'N', 2) s",  # names that differ in case alone
    ],
)
def test_a_batch_that_does_not_fit_leaves_the_table(spark, batch):
    store = new_store(spark)
    backfill_seasons(store, "t", [(2001, spark.sql(FIRST))], S1)
    before = store.read("t").dtypes
    with pytest.raises(LoadError):
        backfill_seasons(store, "t", [(2002, spark.sql(batch))], S1)
    assert store.read("t").dtypes == before and store.read("t").count() == 2
