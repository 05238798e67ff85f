"""Which load runs have begun and ended in a namespace, so that a later run can go on where one broke off."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime

from ..sinks.tables import TableStore, season_label
from ..sources.spec import DatasetSpec


class RunJournal:
    """Notes of runs beside a namespace's tables.

    A run's note names its datasets, seasons and load stamp.  What it has
    finished stands in the tables' own records, written with each season and
    snapshot, so the two cannot disagree.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.folder = f"{store.database_path(store.ns.name)}/_runs"
        self._current: str | None = None

    def broken_off(self, specs: Sequence[DatasetSpec], years: tuple[int, int]) -> list[str]:
        """Load stamps of the latest run, if it has the same datasets and seasons and never ended, and of those it continued."""
        names = self.store.files.names(self.folder)
        begun = [name for name in names if name.endswith(".json")]
        if not begun or begun[-1].replace(".json", ".done") in names:
            return []
        last = json.loads(self.store.files.read(f"{self.folder}/{begun[-1]}"))
        same = last["datasets"] == [s.key for s in specs] and last["years"] == list(years)
        return last["stamps"] if same else []

    def begin(self, specs: Sequence[DatasetSpec], years: tuple[int, int], run_ts: datetime, continues: list[str]) -> None:
        number = sum(name.endswith(".json") for name in self.store.files.names(self.folder)) + 1
        self._current = f"{self.folder}/{number:09d}"
        note = {"datasets": [s.key for s in specs], "years": list(years), "stamps": [*continues, run_ts.isoformat()]}
        self.store.files.write(f"{self._current}.json", json.dumps(note))

    def end(self) -> None:
        self.store.files.write(f"{self._current}.done", "")

    def left_to_load(self, spec: DatasetSpec, years: tuple[int, int], stamps: list[str]) -> list[int] | None:
        """Seasons of the range that none of these loads finished; for a snapshot an empty list, or None once it is finished."""
        loads = self.store.record(spec.table).get("loads", {}) if stamps else {}
        finished = lambda label: not set(stamps).isdisjoint(loads.get(label, []))
        if not spec.seasonal:
            return None if finished("") else []
        seasons = [season for season in range(*years) if not finished(season_label(season))]
        return seasons if seasons or years[0] >= years[1] else None
