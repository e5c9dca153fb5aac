"""Job discovery for the CLI and other callers that need to enumerate all jobs."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from wagelens.plans import (
    comparison,
    deliveries,
    estimates,
    files,
    offers,
    pages,
    refresh,
    serving,
    snapshots,
    statistics,
    wages,
)
from wagelens.streaming import offers as offer_streams
from wagelens.streaming import pages as page_streams
from wagelens.streaming import wages as wage_streams

Job = Callable[..., DataFrame]

_LOAD_MODULES = (refresh, deliveries, snapshots, pages, statistics, files, serving)
_REPORT_MODULES = (comparison, offers, wages, estimates)
_STREAM_MODULES = (page_streams, offer_streams, wage_streams)


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: the job modules' public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in _LOAD_MODULES + _REPORT_MODULES + _STREAM_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if it has one. Tests check the job's output against this query."""
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
