"""Registry of the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barcast.plans import (
    bars,
    features,
    forecasts,
    indicators,
    models,
    monitoring,
    quality,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        bars,
        quality,
        indicators,
        features,
        models,
        forecasts,
        monitoring,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
