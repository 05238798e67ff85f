"""Table operators: schema comparison, conforming, unions, row versions and profiles."""

from .conform import append_by_name, conform, union_schema
from .latest import dedupe_exact, latest_by_key, upsert_latest
from .profile import approx_column_profile, column_null_profile, season_load_profile, season_row_counts
from .schema import (
    FoldedColumn,
    NewColumn,
    SchemaError,
    TypeDrift,
    case_collisions,
    check_case_collisions,
    check_type_drift,
    fold_schemas,
    folded_struct,
    schema_diff,
    storable_type,
    type_drift,
)
from .schema_frames import case_collision_frame, schema_diff_frame, schema_fold_frame, type_drift_frame
from .versions import latest_load_rows

__all__ = [
    "case_collision_frame",
    "latest_load_rows",
    "schema_diff_frame",
    "schema_fold_frame",
    "type_drift_frame",
    "FoldedColumn",
    "NewColumn",
    "SchemaError",
    "TypeDrift",
    "append_by_name",
    "approx_column_profile",
    "case_collisions",
    "check_case_collisions",
    "check_type_drift",
    "column_null_profile",
    "conform",
    "dedupe_exact",
    "fold_schemas",
    "folded_struct",
    "latest_by_key",
    "schema_diff",
    "season_load_profile",
    "season_row_counts",
    "storable_type",
    "type_drift",
    "union_schema",
    "upsert_latest",
]
