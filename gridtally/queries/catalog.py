"""Discover this package's queries by name, for the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridtally.queries import (
    extracts,
    fact_audits,
    loads,
    maintenance,
    models,
    records,
    reports,
    staged_files,
    streams,
)

_MODULES = (
    extracts,
    staged_files,
    records,
    loads,
    maintenance,
    fact_audits,
    reports,
    streams,
    models,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def catalog() -> dict[str, Query]:
    """Return every public function whose required parameters are exactly ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: Query(
            function,
            inspect.getdoc(function).splitlines()[0],
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
