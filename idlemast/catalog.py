"""Look up the library's jobs and their reference SQL by name."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from itertools import chain
from pathlib import Path

from pyspark.sql import DataFrame

from idlemast import plans, streaming

Job = Callable[..., DataFrame]

_PACKAGES = (plans, streaming)


def jobs() -> dict[str, Job]:
    """Return the public functions of every ``jobs`` module, keyed by name, in definition order."""
    jobs_by_name = {}
    for module_info in chain(
        *[
            pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
            for package in _PACKAGES
        ]
    ):
        if module_info.name.endswith(".jobs"):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs_by_name[name] = member
    return jobs_by_name


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB query over the input tables that is equivalent to a job run with default settings.

    Returns None if the job has no SQL equivalent. In a ``.sql`` file, ``${other}`` inlines ``other.sql``.
    """
    return _render_sql(name) if name in _find_sql_files() else None


def _render_sql(name: str) -> str:
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{_render_sql(match[1])})", template
    )


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        file.stem: file
        for package in _PACKAGES
        for file in Path(package.__file__).parent.rglob("*.sql")
    }
