"""Registry of jobs whose only required arguments are ``spark`` and ``source``, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from zonepress.plans import (
    cascades,
    checks,
    deliveries,
    documents,
    export,
    history,
    imports,
    json_publication,
    learning,
    publication,
    reports,
    spatial,
    trials,
)
from zonepress.streaming import deliveries as delivery_streams
from zonepress.streaming import features as feature_streams

_JOB_MODULES = (
    deliveries,
    trials,
    imports,
    export,
    history,
    publication,
    json_publication,
    cascades,
    documents,
    checks,
    spatial,
    reports,
    learning,
    delivery_streams,
    feature_streams,
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required == ["spark", "source"]
        and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and _is_job(function)
}
