"""Reference SQL for the output of each job under its default settings.

The queries target DuckDB and favour clarity over speed. They share no code with the jobs, which
are tested against them. Each is stored in `sql/<module>/<job>.sql` next to its job's module.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).parent / "plans" / "sql" / "shared_terms.sql"


def read_job_sql(job: Callable) -> str | None:
    """Read a job's raw reference query, or return None if the job has no SQL equivalent."""
    module_path = Path(inspect.getfile(job))
    sql_path = module_path.parent / "sql" / module_path.stem / f"{job.__name__}.sql"
    return sql_path.read_text("utf-8") if sql_path.exists() else None


def build_job_sql(job: Callable) -> str | None:
    """Return a job's query with the shared CTEs. It expects views named after the input tables."""
    return (query := read_job_sql(job)) and prepend_shared_ctes(query)


def prepend_shared_ctes(query: str) -> str:
    """Prefix `query` with the shared CTEs it may reference, such as `completed` or `cuisines`."""
    return f"{_SHARED_CTES_PATH.read_text('utf-8')}SELECT * FROM (\n{query})"
