"""Where batches come from: dataset specs, the catalog, scans and function-backed sources."""

from .catalog import (
    SelectionError,
    catalog_selection_frame,
    resolve_catalog,
    select_datasets,
    specs_from_catalog,
    warn_unapplied,
)
from .function_source import read_function_parts, read_function_source, season_function_source
from .scans import season_batches, season_range, snapshot
from .spec import DEFAULT_YEARS, VARIANT_OPTIONS, DatasetSpec, variant_filter

__all__ = [
    "DEFAULT_YEARS",
    "VARIANT_OPTIONS",
    "DatasetSpec",
    "SelectionError",
    "catalog_selection_frame",
    "read_function_parts",
    "read_function_source",
    "resolve_catalog",
    "season_batches",
    "season_function_source",
    "season_range",
    "select_datasets",
    "snapshot",
    "specs_from_catalog",
    "variant_filter",
    "warn_unapplied",
]
