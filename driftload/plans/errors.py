"""Errors raised by load jobs."""

from __future__ import annotations


class LoadError(RuntimeError):
    """A dataset failed to load; names the dataset and, for seasonal loads, the season.

    Everything committed before the failure stays committed.
    """

    def __init__(self, dataset: str, season: int | None, cause: BaseException):
        where = f"dataset {dataset!r}" + (f" season {season}" if season is not None else "")
        super().__init__(f"{where}: {type(cause).__name__}: {cause}")
        self.dataset = dataset
        self.season = season
