"""Load jobs: full refresh, season backfills, the catalog run and its reconciliation."""

from .backfill import append_season, backfill_one_pass, backfill_seasons, fold_batches
from .errors import LoadError
from .history import extend_history, refresh_with_history
from .missing import fetch_missing, missing_parts
from .reconcile import reconcile
from .refresh import full_refresh, prepare_batch
from .run import REPORT_SCHEMA, DatasetLoad, RunResult, load

__all__ = [
    "REPORT_SCHEMA",
    "DatasetLoad",
    "LoadError",
    "RunResult",
    "append_season",
    "backfill_one_pass",
    "backfill_seasons",
    "extend_history",
    "fetch_missing",
    "fold_batches",
    "full_refresh",
    "load",
    "missing_parts",
    "prepare_batch",
    "reconcile",
    "refresh_with_history",
]
