"""The dataset catalog: a table of entries resolved to :class:`DatasetSpec` values.

A catalog table has one row per dataset: ``dataset_key``, ``table_name``,
``source_table``, ``seasonal``, ``season_column``, ``downcast``, the
variant options ``s_type`` (a list), ``positions``, ``stat_type``,
``level``, ``frequency`` and ``catalog_order``.  An option is applied only
when it holds a single string; a list-valued option is reported as not
applied instead of being dropped silently.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .spec import VARIANT_OPTIONS, DatasetSpec

log = logging.getLogger(__name__)

LIST_OPTIONS = ("s_type",)


class SelectionError(KeyError):
    """A pick or an exclusion names no catalog dataset."""


def resolve_catalog(catalog: DataFrame) -> DataFrame:
    """Resolve each entry to its source, mode and the options that bind to it.

    Output: ``dataset_key, table_name, source_table, mode, season_column,
    downcast, filters, unapplied``.  ``filters`` holds ``name=value`` for each
    string option in the order positions, stat_type, level, frequency;
    ``unapplied`` names options set to something other than one string.
    Values are taken exactly.
    """
    present = set(catalog.columns)
    parts = [
        F.when(F.col(o).isNotNull(), F.concat(F.lit(f"{o}="), F.col(o)))
        for o in VARIANT_OPTIONS
        if o in present
    ]
    filters = F.filter(F.array(*parts), lambda x: x.isNotNull()) if parts else F.array().cast("array<string>")
    unapplied_parts = [F.when(F.col(o).isNotNull(), F.lit(o)) for o in LIST_OPTIONS if o in present]
    unapplied = (
        F.filter(F.array(*unapplied_parts), lambda x: x.isNotNull())
        if unapplied_parts
        else F.array().cast("array<string>")
    )
    return catalog.select(
        "dataset_key",
        "table_name",
        "source_table",
        F.when(F.col("seasonal"), F.lit("seasonal")).otherwise(F.lit("snapshot")).alias("mode"),
        F.when(F.col("seasonal"), F.col("season_column")).alias("season_column"),
        F.coalesce(F.col("downcast"), F.lit(False)).alias("downcast"),
        filters.alias("filters"),
        unapplied.alias("unapplied"),
    )


def specs_from_catalog(catalog: DataFrame, source_dir: str, fmt: str = "parquet") -> list[DatasetSpec]:
    """Build the specs of a catalog table whose sources are ``<source_dir>/<source_table>.parquet``.

    The catalog is configuration (one row per dataset), so it is collected
    to the driver; no data rows are.
    """
    rows = catalog.orderBy("catalog_order").collect()
    specs = []
    for r in rows:
        d = r.asDict()
        filters = {o: d[o] for o in VARIANT_OPTIONS if isinstance(d.get(o), str)}
        unapplied = tuple(o for o in LIST_OPTIONS + VARIANT_OPTIONS if d.get(o) is not None and not isinstance(d[o], str))
        specs.append(
            DatasetSpec(
                key=d["dataset_key"],
                table=d["table_name"],
                seasonal=bool(d["seasonal"]),
                path=f"{source_dir.rstrip('/')}/{d['source_table']}.{fmt}",
                format=fmt,
                season_column=d.get("season_column") if d["seasonal"] else None,
                filters=filters,
                unapplied=unapplied,
                downcast=bool(d.get("downcast")) if isinstance(d.get("downcast"), bool) else False,
                order=int(d["catalog_order"]),
            )
        )
    return specs


def select_datasets(
    specs: Sequence[DatasetSpec],
    pick: str = "all",
    exclude: Iterable[str] = (),
) -> list[DatasetSpec]:
    """Datasets a run loads, in catalog order.

    A dataset is selected when ``pick`` is ``"all"`` or equals its key and
    its key is not excluded; exclusion wins.  Keys compare exactly, and an
    unknown pick or exclusion (a table name that is not a key, say) raises
    :class:`SelectionError` before anything loads.
    """
    if isinstance(exclude, str):
        exclude = [exclude]
    exclude = list(exclude)
    keys = [s.key for s in specs]
    unknown = [k for k in ([] if pick == "all" else [pick]) + exclude if k not in keys]
    if unknown:
        raise SelectionError(f"not catalog dataset keys: {', '.join(map(repr, unknown))}")
    chosen = [s for s in sorted(specs, key=lambda s: s.order) if pick in ("all", s.key) and s.key not in exclude]
    return chosen


def warn_unapplied(spec: DatasetSpec) -> None:
    """Say that a dataset's list-valued options were not applied."""
    if spec.unapplied:
        msg = f"dataset {spec.key!r}: options {', '.join(spec.unapplied)} hold a list and are not applied"
        log.warning(msg)
        warnings.warn(msg, stacklevel=3)


def catalog_selection_frame(catalog: DataFrame, pick: str = "all", exclude: Iterable[str] = ()) -> DataFrame:
    """The catalog rows a run selects: ``dataset_key, catalog_order``."""
    exclude = [exclude] if isinstance(exclude, str) else list(exclude)
    keys = [r[0] for r in catalog.select("dataset_key").collect()]
    unknown = [k for k in ([] if pick == "all" else [pick]) + exclude if k not in keys]
    if unknown:
        raise SelectionError(f"not catalog dataset keys: {', '.join(map(repr, unknown))}")
    cond = F.lit(True) if pick == "all" else (F.col("dataset_key") == F.lit(pick))
    if exclude:
        cond = cond & ~F.col("dataset_key").isin(exclude)
    return catalog.where(cond).select("dataset_key", F.col("catalog_order").cast("int").alias("catalog_order"))
