"""Intermediate tables and files in the folder that all machines of a cluster share."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import work_root


_PACKAGE = Path(__file__).resolve().parents[1]
_SENT = "driftload.package.sent"


def send_package(spark: SparkSession) -> None:
    """Let tasks import this package where it is not installed but was found beside the driver program.

    Nothing is sent when PYTHONPATH names its folder or it is installed.  Spark
    hands the archive out to the executors itself.
    """
    root = str(_PACKAGE.parent)
    known = root in os.environ.get("PYTHONPATH", "").split(os.pathsep) or "site-packages" in root
    if known or spark.conf.get(_SENT, None) == spark.sparkContext.applicationId:
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{_PACKAGE.name}", "zip", root, _PACKAGE.name)
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SENT, spark.sparkContext.applicationId)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder nobody has used, under the session's shared folder, or its warehouse where none is set."""
    root = work_root(spark) or spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once as Parquet to the shared folder and read from there.

    Cuts the lineage: later steps and lost tasks read these files instead of
    computing the rows again.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it for a URI or an absolute path; usable in tasks."""
    return fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("file:") else f"file://{uri}")


def numbered(df: DataFrame, name: str, **columns) -> DataFrame:
    """The rows, stored once, as ``row`` with a number ``uid`` of their own beside the given columns.

    Keeping a row's own columns inside ``row`` leaves room for names of any
    kind among them; ``uid`` tells repeated rows apart.
    """
    named = [column.alias(key) for key, column in columns.items()]
    return stored(df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("uid"), *named), name)


def kept_rows(rows: DataFrame, keep: DataFrame) -> DataFrame:
    """The original columns of those numbered rows whose ``uid`` is in ``keep``."""
    return rows.join(keep.select("uid"), "uid", "left_semi").select("row.*")
