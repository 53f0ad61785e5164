"""A journal of each job's final status for each run date."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from tallyhouse.errors import ConstraintViolation
from tallyhouse.sources.locations import Location

OK, REFUSED, FAILED = "ok", "refused", "failed"

_COLUMNS = "job string, run_date date, status string, row_count bigint, cause string"

log = logging.getLogger(__name__)


class Journal:
    """A status log with one small file per job and run date, so jobs can write concurrently."""

    def __init__(self, directory: Location):
        self._folder = directory

    def record(
        self,
        job: str,
        run_date: date,
        status: str,
        row_count: int = 0,
        cause: str | None = None,
    ) -> None:
        """Record a run's status, overwriting any earlier entry for this job and date."""
        if status != OK:
            log.warning("%s %s on %s: %s", job, status, run_date, cause)
        entry = {
            "job": job,
            "run_date": run_date.isoformat(),
            "status": status,
            "row_count": row_count,
            "cause": cause,
        }
        self._file(job, run_date).write_text(json.dumps(entry), replace=True)

    def status(self, job: str, run_date: date) -> str | None:
        """Return the recorded status, or ``None`` if there is no entry."""
        file = self._file(job, run_date)
        return json.loads(file.read_text())["status"] if file.exists() else None

    def read(self, run_date: date | None = None) -> DataFrame:
        """Read the entries for one run date, or for all dates if none is given."""
        spark = self._folder.spark
        directory = self._folder / run_date.isoformat() if run_date else self._folder
        if not directory.exists():
            return spark.createDataFrame([], _COLUMNS)
        return spark.read.json(directory.uri, _COLUMNS, recursiveFileLookup=True)

    @contextmanager
    def reporting_refusal(
        self, job: str, run_date: date | None = None
    ) -> Iterator[None]:
        """Record and suppress a ``ConstraintViolation`` so that later steps still run.

        The run date defaults to today.
        """
        try:
            yield
        except ConstraintViolation as violation:
            self.record(job, run_date or date.today(), REFUSED, cause=violation.cause)

    def _file(self, job: str, run_date: date) -> Location:
        return self._folder / f"{run_date.isoformat()}/{job}.json"
