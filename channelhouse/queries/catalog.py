"""Registry of query entry points by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from channelhouse.queries import (
    images,
    ingest,
    learned,
    market,
    marts,
    posts,
    quality,
    serving,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        marts,
        quality,
        serving,
        images,
        posts,
        market,
        learned,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
