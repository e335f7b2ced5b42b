"""Look up queries by name and parse their parameters from strings."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame

from indexframe.plans import (
    archive,
    inflation,
    ingest,
    modelling,
    publishing,
    quality,
    sheets,
    streams,
)

TOPICS = (publishing, ingest, sheets, archive, quality, inflation, modelling, streams)

# String parsers, keyed by the type of the parameter's default value.
_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    tuple: lambda text: tuple(text.split(",")),
}


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all topic modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is module
        and name[0] != "_"
    }


def describe_query(query: Callable[..., DataFrame]) -> str:
    """Return a query's docstring, followed by its parameters and their defaults."""
    parameters = (
        f"  {name}={default}"
        for name, default in _get_parameter_defaults(query).items()
    )
    return "\n".join([inspect.getdoc(query), "", *parameters]).rstrip()


def parse_parameters(
    query: Callable[..., DataFrame], settings: Iterable[str]
) -> dict[str, object]:
    """Parse strings like ``base_year=2023`` into keyword arguments for ``query``."""
    defaults = _get_parameter_defaults(query)
    parsed = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in defaults:
            raise ValueError(f"{query.__name__} takes {list(defaults)}, not {name!r}")
        parsed[name] = _PARSERS[type(defaults[name])](raw_value)
    return parsed


def _get_parameter_defaults(query: Callable[..., DataFrame]) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if type(param.default) in _PARSERS
    }
