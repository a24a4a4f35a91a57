"""Job registry. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("loading", "sources", "plans", "quality", "streaming")


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _iter_job_modules() -> Iterator[ModuleType]:
    for package in (import_module(f"tillbook.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield import_module(module_info.name)


JOBS = discover_jobs(*_iter_job_modules())
