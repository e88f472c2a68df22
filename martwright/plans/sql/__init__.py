"""Reference DuckDB SQL over the source tables for jobs that return exact results.

The statements share no code with the jobs, so tests can cross-check the two implementations.
"""

from __future__ import annotations

from importlib import resources

_SHARED_RELATIONS_FILE = "shared_relations"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    names = (entry.name for entry in resources.files(__name__).iterdir())
    stems = (name.removesuffix(".sql") for name in names if name.endswith(".sql"))
    return sorted(stem for stem in stems if stem != _SHARED_RELATIONS_FILE)


def statement(job_name: str) -> str:
    """Return the complete SQL for a job, expanding any nested includes of the shared relations."""
    return with_shared_relations(
        _read_sql(job_name).replace(
            f"-- include {_SHARED_RELATIONS_FILE}\n", _read_sql(_SHARED_RELATIONS_FILE)
        )
    )


def with_shared_relations(query: str) -> str:
    """Prepend the shared relations, such as `sale` and `lead`, to make a query self-contained."""
    return f"{_read_sql(_SHARED_RELATIONS_FILE)}SELECT * FROM (\n{query})"


def _read_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
