"""Versioned storage for the catalog, its history and business day progress."""

import re
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.sources import files
from shelflake.sources.tables import create_empty_df, replace_partitions, table_scan

SEED = "seed"
LOAD = "load"
OPEN = "open"
CLOSE = "close"

_STATE_FOLDER_PATTERN = re.compile(r"(\d+)-([a-z]+)-(\d{4}-\d\d-\d\d)")


class CatalogState(NamedTuple):
    """A catalog version: its sequence number, and the step and day that produced it."""

    number: int
    step: str
    day: date


class CatalogStore:
    """File-based store that writes every catalog change as a new state.

    Jobs never overwrite their own input. A state is visible only after its write commits, so
    changes are atomic, and the folder names tell a restarted job which steps have completed.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, format: str = "parquet"):
        self.spark = spark
        self._format = format
        self._states = f"{root}/books"
        self._history = f"{root}/books_history"
        self._finished = f"{root}/finished_days"

    def seed(
        self, books: DataFrame, history: DataFrame | None, closed_through: date
    ) -> None:
        """Initialize the store from an existing catalog last closed on ``closed_through``."""
        if self.latest() is not None:
            raise ValueError(f"There is already a catalog in {self._states}.")
        if history is not None:
            self.write_history(history)
        self.commit(books, SEED, closed_through)

    def take_over(self, source: "CatalogStore") -> None:
        """Migrate the history, latest states and business day progress from another store."""
        if source.latest() is None:
            return
        self.write_history(source.history())
        states = {
            source.latest(SEED, CLOSE),
            source.latest(SEED, OPEN, CLOSE),
            source.latest(),
        }
        for state in sorted(states - {None}):
            self.commit(source.books(state), state.step, state.day)
        files.write_note(
            self.spark, f"{self._finished}/{source.next_day() - timedelta(days=1)}"
        )

    def latest(self, *steps: str) -> CatalogState | None:
        """Return the latest committed state, optionally restricted to the given ``steps``."""
        candidates = (s for s in self._attempts() if not steps or s.step in steps)
        return next(filter(self._is_committed, candidates), None)

    def books(self, state: CatalogState | None = None) -> DataFrame:
        """Read the catalog at ``state`` (default: latest). Empty before the first commit."""
        state = state or self.latest()
        if state is None:
            return create_empty_df(self.spark, schemas.BOOKS)
        return table_scan(
            self.spark, self._path(state), schemas.BOOKS, format=self._format
        )

    def commit(self, books: DataFrame, step: str, day: date) -> CatalogState:
        """Write ``books`` as the next catalog state and return that state."""
        number = max((state.number for state in self._attempts()), default=0) + 1
        state = CatalogState(number, step, day)
        files.write_with_success_marker(
            books.select(*schemas.BOOKS.names), self._path(state), self._format
        )
        return state

    def is_closed(self, day: date) -> bool:
        """Return whether the catalog already reflects the close step for ``day``."""
        state = self.latest(SEED, CLOSE)
        return state is not None and state.day >= day

    def is_opened(self, day: date) -> bool:
        """Return whether the catalog is at or past the open step for ``day``."""
        state = self.latest(SEED, OPEN, CLOSE)
        return state is not None and state.day >= day

    def require_turn(self, day: date) -> None:
        """Raise ``ValueError`` unless ``day`` is the next business day to close."""
        last_close = self.latest(SEED, CLOSE)
        expected_day = (
            last_close.day + timedelta(days=1) if last_close else self.next_day()
        )
        if day != expected_day:
            raise ValueError(
                f"The next day to close is {expected_day}, not {day}. No day may be skipped."
            )

    def history(self) -> DataFrame:
        """Read all history snapshots."""
        return table_scan(
            self.spark, self._history, schemas.HISTORY, True, self._format
        )

    def write_history(self, snapshots: DataFrame) -> None:
        """Write snapshots, overwriting any existing partitions for the same dates."""
        replace_partitions(
            snapshots, self._history, "snapshot_date", format=self._format
        )

    def next_day(self) -> date:
        """Return the first unfinished business day.

        Processing starts the day after the seed's last close, or on the first load day if unseeded.
        """
        finished_days = [
            date.fromisoformat(name)
            for name in files.children(self.spark, self._finished)
        ]
        if finished_days:
            return max(finished_days) + timedelta(days=1)
        first_state = next(filter(self._is_committed, reversed(self._attempts())), None)
        if first_state is None:
            raise ValueError("There is no catalog yet. Seed or load one first.")
        return (
            first_state.day + timedelta(days=1)
            if first_state.step == SEED
            else first_state.day
        )

    def finish(self, day: date) -> None:
        """Mark ``day`` as finished to advance the business day. It must already be closed."""
        if not self.is_closed(day):
            raise ValueError(f"{day} cannot be finished before it is closed.")
        files.write_note(self.spark, f"{self._finished}/{day}")

    def _attempts(self) -> list[CatalogState]:
        """List all states, including uncommitted ones, newest first."""
        matches = map(
            _STATE_FOLDER_PATTERN.fullmatch, files.children(self.spark, self._states)
        )
        states = [
            CatalogState(int(m[1]), m[2], date.fromisoformat(m[3]))
            for m in matches
            if m
        ]
        return sorted(states, reverse=True)

    def _is_committed(self, state: CatalogState) -> bool:
        return files.is_committed(self.spark, self._path(state))

    def _path(self, state: CatalogState) -> str:
        return f"{self._states}/{state.number:06d}-{state.step}-{state.day}"
