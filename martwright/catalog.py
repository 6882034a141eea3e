"""Discover the package's jobs and streams by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from martwright import models, plans, streaming
from martwright.streaming.job import StreamJob


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: obj
        for name, obj in _iter_definitions()
        if inspect.isfunction(obj)
        and list(inspect.signature(obj).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_streams() -> dict[str, type[StreamJob]]:
    """Return all streaming jobs that read from bronze, keyed by output directory name."""
    return {
        obj.name: obj
        for _, obj in _iter_definitions()
        if inspect.isclass(obj)
        and issubclass(obj, StreamJob)
        and not inspect.isabstract(obj)
    }


def _iter_definitions() -> Iterator[tuple[str, object]]:
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, obj in vars(importlib.import_module(module.name)).items():
                if (
                    not name.startswith("_")
                    and getattr(obj, "__module__", "") == module.name
                ):
                    yield name, obj
