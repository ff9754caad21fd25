"""A staging table in which a rerun supersedes the rows previously staged by the same run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reviewmill.functions import times
from reviewmill.plans.staging import (
    ALL_DAYS,
    APP_STORE,
    PLAY_STORE,
    RunDateRange,
    get_run_timestamp,
)
from reviewmill.sources.stored import StoredTable, TableWrite

_STORE_CODES = {PLAY_STORE: "play", APP_STORE: "ios", None: "both"}
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S%f"


@dataclass(frozen=True)
class RunScope:
    """The runs covered by a write: daily runs, a migration, or both, for one or both stores."""

    platform: str | None = None
    days: RunDateRange | None = ALL_DAYS
    migration: datetime | None = None

    def __str__(self) -> str:
        timestamp = self.migration and times.to_utc(self.migration).strftime(
            _TIMESTAMP_FORMAT
        )
        return f"{_STORE_CODES[self.platform]}.{self.days or ''}.{timestamp or ''}"

    @classmethod
    def of(cls, write: TableWrite) -> RunScope:
        """Parse the run scope from the prefix of a write's label."""
        store_code, days, timestamp, _ = write.label.split(".", 3)
        bounds = (
            date.fromisoformat(day) if day[0].isdigit() else None
            for day in days.split("_")
        )
        return cls(
            next(
                platform
                for platform, code in _STORE_CODES.items()
                if code == store_code
            ),
            RunDateRange(*bounds) if days else None,
            (
                datetime.strptime(timestamp, _TIMESTAMP_FORMAT).replace(tzinfo=UTC)
                if timestamp
                else None
            ),
        )

    def own(self) -> Column:
        """Return a predicate matching the staged rows in this scope."""
        in_scope = lit(False)
        if self.days:
            in_scope |= self.days.cover("run_at") & (
                col("run_at") == get_run_timestamp("run_at")
            )
        if self.migration:
            in_scope |= col("run_at") == times.timestamp_literal(self.migration)
        return (
            in_scope & (col("platform") == self.platform) if self.platform else in_scope
        )

    def overlap(self, other: RunScope) -> bool:
        if self.platform and other.platform and self.platform != other.platform:
            return False
        if self.days and other.days and self.days.overlap(other.days):
            return True
        timestamps = self.migration, other.migration
        return all(timestamps) and times.to_utc(timestamps[0]) == times.to_utc(
            timestamps[1]
        )


class StagingTable(StoredTable):
    """A table partitioned by run scope, with each write in a folder named after its scope.

    Writes are append-only. Superseded rows in earlier folders are filtered out on read, and a
    folder is skipped entirely once a later write has exactly the same scope.
    """

    def stage(self, df: DataFrame, scope: RunScope, label: str = "") -> Self:
        """Stage ``df`` as the output of ``scope``; a ``label`` makes the write idempotent."""
        if label and label in self.labels():
            return self
        return self.append(df, f"{scope}.{label or uuid.uuid4().hex}")

    def labels(self) -> list[str]:
        return [label.split(".", 3)[-1] for label in super().labels()]

    def present_writes(self) -> list[TableWrite]:
        return sorted(
            {RunScope.of(write): write for write in super().present_writes()}.values()
        )

    def read(self, scope: RunScope | None = None) -> DataFrame:
        """Read the current rows; an optional ``scope`` filters them and prunes other folders."""
        writes = {write: RunScope.of(write) for write in self.present_writes()}
        writes = {
            write: write_scope
            for write, write_scope in writes.items()
            if not scope or scope.overlap(write_scope)
        }
        superseded_conditions = [
            (col("write") < write.name) & write_scope.own()
            for write, write_scope in writes.items()
            if any(
                other < write and write_scope.overlap(other_scope)
                for other, other_scope in writes.items()
            )
        ]
        df = self._scan(list(writes), ~reduce(or_, superseded_conditions, lit(False)))
        return df.filter(scope.own()) if scope else df
