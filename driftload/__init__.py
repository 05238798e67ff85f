"""driftload: a catalog-driven, schema-evolving table loader on Spark.

Describe each dataset once (:class:`DatasetSpec`, or a catalog table), then
either refresh it in full or backfill it season by season.  Every row is
stamped with the run's load time, new columns are added as they appear,
missing ones read NULL, and rows are appended by column name.
"""

from .functions import STAMP_COLUMN, normalize_for_storage, run_timestamp, with_load_stamp
from .plans import LoadError, backfill_one_pass, backfill_seasons, full_refresh, load, reconcile
from .sinks import Namespace, TableStore, reopen_namespace
from .sources import DEFAULT_YEARS, DatasetSpec, select_datasets, specs_from_catalog

__all__ = [
    "DEFAULT_YEARS",
    "STAMP_COLUMN",
    "DatasetSpec",
    "LoadError",
    "Namespace",
    "TableStore",
    "backfill_one_pass",
    "backfill_seasons",
    "full_refresh",
    "load",
    "normalize_for_storage",
    "reconcile",
    "reopen_namespace",
    "run_timestamp",
    "select_datasets",
    "specs_from_catalog",
    "with_load_stamp",
]
