"""Column-level rules: stamp, storage normalisation and type conversion."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftload.functions import conversion_verdict, normalize_for_storage, run_timestamp, with_load_stamp
from driftload.operators import conform

S1 = datetime(2025, 1, 1, tzinfo=timezone.utc)


def test_stamp_replaces_existing_column_and_is_stable(spark):
    df = spark.createDataFrame([(1, "old"), (2, "old")], "id bigint, _DATE_LOADED string")
    out = with_load_stamp(df, S1)
    assert out.columns == ["id", "_date_loaded"]
    assert dict(out.dtypes)["_date_loaded"] == "timestamp"
    micros = {r[0] for r in out.select(F.unix_micros("_date_loaded")).collect()}
    assert micros == {int(S1.timestamp() * 1_000_000)}
    # Reading again later gives the same instant: it is a literal.
    assert {r[0] for r in out.select(F.unix_micros("_date_loaded")).collect()} == micros


def test_run_timestamp_reads_naive_as_utc():
    naive = datetime(2025, 1, 1)
    assert run_timestamp(naive) == S1
    east = datetime(2025, 1, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    assert run_timestamp(east) == S1


def test_normalize_nan_void_and_downcast(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 0.1, None)], "id bigint, x double, note void")
    out = normalize_for_storage(df)
    assert dict(out.dtypes) == {"id": "bigint", "x": "double", "note": "string"}
    assert sorted(r.x for r in out.collect() if r.x is not None) == [0.1]
    assert [r.x for r in out.orderBy("id").collect()][0] is None
    down = normalize_for_storage(df, downcast=True)
    assert dict(down.dtypes)["x"] == "float"


@pytest.mark.parametrize(
    "batch,target,verdict",
    [
        (T.IntegerType(), T.LongType(), "cast"),
        (T.LongType(), T.IntegerType(), "cast_checked"),
        (T.DoubleType(), T.LongType(), "round_half_even"),
        (T.LongType(), T.StringType(), "to_text"),
        (T.BooleanType(), T.StringType(), "to_text"),
        (T.StringType(), T.DoubleType(), "error"),
        (T.BooleanType(), T.LongType(), "error"),
        (T.NullType(), T.DoubleType(), "null"),
        (T.FloatType(), T.DoubleType(), "cast"),
        (T.IntegerType(), T.IntegerType(), "same"),
    ],
)
def test_conversion_verdicts(batch, target, verdict):
    assert conversion_verdict(batch, target) == verdict


def test_type_drift_conversions(spark):
    """Made-up batches retyping the columns of a BIGINT/DOUBLE/STRING target."""
    target = T.StructType([T.StructField("n", T.LongType()), T.StructField("d", T.DoubleType()), T.StructField("s", T.StringType())])
    n = spark.createDataFrame([(2.5,), (3.5,), (-2.7,), (float("nan"),)], "n double")
    assert [r.n for r in conform(n, target).collect()] == [2, 4, -3, None]
    d = spark.createDataFrame([(7,)], "d int")
    assert conform(d, target).collect()[0].d == 7.0
    s = spark.createDataFrame([(12,)], "s bigint")
    assert conform(s, target).collect()[0].s == "12"
    with pytest.raises(TypeError):
        conform(spark.createDataFrame([("1.5",)], "d string"), target)
    with pytest.raises(TypeError):
        conform(spark.createDataFrame([(True,)], "n boolean"), target)
    v = spark.createDataFrame([(None,)], "d void")
    assert conform(v, target).collect()[0].d is None


def test_checked_narrowing_fails_on_overflow(spark):
    target = T.StructType([T.StructField("n", T.IntegerType())])
    ok = spark.createDataFrame([(5,)], "n bigint")
    assert conform(ok, target).collect()[0].n == 5
    big = spark.createDataFrame([(2**40,)], "n bigint")
    with pytest.raises(Exception, match="out of range"):
        conform(big, target).collect()
