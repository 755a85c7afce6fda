"""A lazily loaded mapping of the input tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame

from zonepress.model.capture import INPUT_TABLES
from zonepress.model.tables import Table


class LazyTables(Mapping):
    """Input tables by name. Each is opened on first access, so a job requires only the tables it reads."""

    def __init__(self, read: Callable[[Table], DataFrame]):
        self._read = cache(read)

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(INPUT_TABLES[name])

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_TABLES)

    def __len__(self) -> int:
        return len(INPUT_TABLES)
