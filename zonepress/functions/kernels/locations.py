"""Resolution of Spark paths to PyArrow file systems inside a task."""

from __future__ import annotations

import re
from urllib.parse import quote

import pyarrow.fs


def resolve_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style location, which is not percent-encoded."""
    uri = re.sub(r"^s3[an]:", "s3:", quote(location, safe=":/@"))
    return pyarrow.fs.FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)
