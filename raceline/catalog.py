"""Registry of the library's jobs and their equivalent SQL queries."""

import functools
import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

from raceline import plans, streaming

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@functools.cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function in a job package that takes `(spark, data_dir)`."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry.update(discover_jobs(importlib.import_module(module.name)))
    return dict(sorted(registry.items()))


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs in a module, keyed by name."""
    return dict(inspect.getmembers(module, _is_job))


@functools.cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's `.sql` files, keyed by query name (the file stem)."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_job_sql(name: str) -> str:
    """Return the DuckDB query equivalent to a job. It expects views named after the input tables.

    A SQL file can declare dependencies on other files in a `-- uses:` line. They are included as CTEs.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files()[cte_name].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _is_job(member: object) -> bool:
    is_public = inspect.isfunction(member) and not member.__name__.startswith("_")
    return is_public and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "data_dir",
    ]
