from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, using the documents schema by default."""

    def create_df(rows, columns="doc_id long, text string", partitions=2):
        schema = to_arrow_schema(StructType.fromDDL(columns))
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        return spark.createDataFrame(arrow_table).coalesce(partitions)

    return create_df


@pytest.fixture(scope="session")
def sample_rows(sample):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()
