"""Reference SQL queries that express job results in terms of the input tables.

Each query uses the DuckDB dialect and is stored next to the job's module as ``<job name>.sql``.
The queries document and independently verify the results; the jobs never run them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference query, or ``None`` if the job has no exact SQL equivalent."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.exists() else None
