"""Column-level building blocks: names, types, the load stamp and storage normalisation."""

from .names import fold, qualified, quote
from .stamp import STAMP_COLUMN, run_timestamp, with_load_stamp
from .storage import downcast_floats, normalize_for_storage
from .types import conversion_verdict, convert, sql_type_name

__all__ = [
    "STAMP_COLUMN",
    "conversion_verdict",
    "convert",
    "downcast_floats",
    "fold",
    "normalize_for_storage",
    "qualified",
    "quote",
    "run_timestamp",
    "sql_type_name",
    "with_load_stamp",
]
