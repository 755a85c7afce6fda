"""Assembly of a single output file from sorted lines that multiple tasks have written to Parquet files."""

from __future__ import annotations

import uuid
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from zonepress.functions.kernels.locations import resolve_file_system


def assemble_file(stretches: pa.Table) -> pa.Table:
    """Concatenate the ``text`` rows for one ``name`` from each Parquet ``path`` into ``<folder>/<name>.xtf``.

    The output is written to a temporary file and then moved into place.
    """
    name = stretches["name"][0]
    folder = stretches["folder"][0].as_py()
    output_fs, root = resolve_file_system(folder)
    temp_path = f"{root}/_drafts/{uuid.uuid4().hex}"
    output_path = f"{root}/{quote(name.as_py(), safe='')}.xtf"
    output_fs.create_dir(f"{root}/_drafts")
    with output_fs.open_output_stream(temp_path) as sink:
        for uri in sorted(
            stretches["path"].to_pylist(), key=lambda uri: (len(uri), uri)
        ):
            source_fs, path = resolve_file_system(unquote(uri))
            for batch in pq.ParquetFile(path, filesystem=source_fs).iter_batches(
                1000, columns=["name", "text"]
            ):
                lines = batch["text"].filter(pc.equal(batch["name"], name)).to_pylist()
                sink.write("\n".join([*lines, ""]).encode())
    output_fs.move(temp_path, output_path)
    return pa.table({"path": [output_path]})
