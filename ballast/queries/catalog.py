"""Registry of query functions by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ballast.queries import (
    accounts,
    executions,
    history,
    ingest,
    market,
    portfolios,
    signals,
    streams,
    trades,
    trading,
)

MODULES = (
    history,
    trades,
    ingest,
    signals,
    portfolios,
    trading,
    accounts,
    executions,
    market,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
