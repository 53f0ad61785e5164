"""Tracking of applied run and load IDs, stored with a table's data for idempotent writes."""

from collections.abc import Iterable, Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame


class RunTrackingMixin:
    """Run tracking for file-based and database tables. Requires ``notes`` and ``append``."""

    @property
    def run_ids(self) -> list[str]:
        return list(self.notes.get("runs", ()))

    def has_run(self, run_id: str) -> bool:
        """Return whether a commit has recorded this run ID (see ``run_note``)."""
        return run_id in self.run_ids

    def run_note(self, run_id: str, extra_metadata: Mapping | None = None) -> dict:
        """Build commit metadata marking a run or load as applied, plus any ``extra_metadata``."""
        return {**(extra_metadata or {}), "runs": [*self.run_ids, run_id]}

    def last_run_before(self, run_date: date) -> date | None:
        """Return the latest earlier run date. Daily runs and backfills use ISO dates as run IDs."""
        dates = []
        for run_id in self.run_ids:
            with suppress(ValueError):
                dates.append(date.fromisoformat(run_id))
        return max((day for day in dates if day < run_date), default=None)

    def append_once(
        self, df: DataFrame, run_id: str | None, metadata: Mapping | None = None
    ) -> None:
        """Append rows unless this run or load was already applied. Without an ID, always append."""
        if run_id is None:
            self.append(df, metadata)
        elif not self.has_run(run_id):
            self.append(df, self.run_note(run_id, metadata))


def build_backfill_metadata(run_dates: Iterable[date]) -> dict:
    """Build commit metadata recording the daily runs that a backfill covers."""
    return {"runs": [run_date.isoformat() for run_date in run_dates]}
