"""Apply vectorised functions to a DataFrame's text with bounded memory and no shuffle."""

from __future__ import annotations

import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepress.llm.arrays import to_byte_buffer
from zonepress.operators.columns import with_column_once

# Approximate chunk size for text processing, independent of Spark's batch size. A single text is never split.
CHUNK_BYTES = 2**19
BATCH_BYTES = 8 * 2**20
ROWS_PER_BATCH = 256


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size unless already configured, since each task holds several copies of a batch."""
    conf = df.sparkSession.conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        conf.set(key, BATCH_BYTES)
    return df


def iter_chunk_slices(
    *columns: pa.Array, n_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices that each contain about ``n_bytes`` of text, summed across all columns."""
    starts = sum(to_byte_buffer(texts)[1][:-1] for texts in columns)
    split_points = np.flatnonzero(np.diff(starts // n_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(starts)])
    )


def iter_text_chunks(texts: pa.Array, n_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield the texts in chunks, replacing nulls with empty strings."""
    return (
        texts[chunk_slice].fill_null("")
        for chunk_slice in iter_chunk_slices(texts, n_bytes=n_bytes)
    )


def make_batch_builder(
    schema_ddl: str,
) -> Callable[[Mapping[str, Any]], pa.RecordBatch]:
    """Return a function that builds an Arrow batch with the given DDL schema from arrays keyed by column name."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return lambda values: pa.record_batch(
        [pa.array(values[field.name], field.type) for field in schema], schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for record-at-a-time input and output."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), ROWS_PER_BATCH)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return limit_arrow_batch_size(df).mapInArrow(map_partition, schema_ddl)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"scratch_{uuid.uuid4().hex}"


def add_text_columns(
    documents: DataFrame,
    func: Callable[[pa.Array], Mapping[str, Any]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from each chunk of ``text``, replacing columns with the same names.

    Only ``text`` is sent to the Python worker, and the UDF is evaluated once regardless of how the columns are used
    downstream. Invalid UTF-8 bytes are converted to replacement characters first.
    """
    to_batch = make_batch_builder(schema_ddl)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_batch(func(chunk)).to_struct_array()
                for chunk in iter_text_chunks(texts, chunk_bytes)
            ]
        )

    schema = StructType.fromDDL(schema_ddl)
    result_col = temp_column_name()
    udf_expr = F.arrow_udf(process_batch, schema)(
        F.make_valid_utf8(F.col("text").cast("string"))
    )
    result_df = with_column_once(
        limit_arrow_batch_size(documents), result_col, udf_expr
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


class _PickleByValue:
    """Wrapper that serialises its value with cloudpickle, including any classes it needs from this package."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
