"""The named jobs: functions of a session and a data folder that return a result table."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

from factorloom.sources.scratch import tidy

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOB_PACKAGES = ("factorloom.plans", "factorloom.streaming")
_jobs: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Offer a function under its own name on the command line.

    Of its intermediate tables, only those that its result reads outlast the call.
    """
    _jobs[function.__name__] = tidy(function)
    return _jobs[function.__name__]


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(import_module(name).__path__, f"{name}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))


def get_job_summary(function: Callable) -> str:
    """The first line of a job's documentation."""
    return inspect.getdoc(function).splitlines()[0]


def get_sql_definition(function: Callable) -> str | None:
    """What a job returns, as plain DuckDB SQL over the input tables, if SQL can state it.

    The statement lies beside the job's module under the job's name, and builds on the shared terms
    in ``sources/common_terms.sql``. It says what is computed, with no regard for scale.
    """
    statement = Path(inspect.getmodule(function).__file__).with_name(
        f"{function.__name__}.sql"
    )
    if not statement.is_file():
        return None
    terms = (files("factorloom.sources") / "common_terms.sql").read_text()
    return f"{terms}SELECT * FROM (\n{statement.read_text()})"
