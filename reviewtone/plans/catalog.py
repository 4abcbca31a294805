"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewtone.plans import (
    datasets,
    end_to_end,
    ingest,
    maintenance,
    reports,
    scoring,
    streams,
    text,
    training,
)

MODULES = (
    ingest,
    datasets,
    text,
    training,
    scoring,
    reports,
    maintenance,
    streams,
    end_to_end,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
