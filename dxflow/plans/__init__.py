"""End-to-end jobs of the flow, one function per job.

Every job takes ``(spark, data_dir, ...)``: ``data_dir`` is the folder that
holds the input tables as ``<name>.parquet``. Jobs return a lazy DataFrame;
jobs that also write tables (preparation, ingest, training, registration)
write them under the session's shared folder and return what they wrote.

Some jobs ship a ``<job>.sql`` file beside their module: the same result
stated in plain SQL over the input tables, used by the test suite as an
independent statement of what the job returns.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str | None:
    """The SQL statement of job ``name``, or None when it has none."""
    path = resources.files(__package__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def sql_statements() -> dict[str, str]:
    """All SQL statements shipped with the jobs, by job name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
