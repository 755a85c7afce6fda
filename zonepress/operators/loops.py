"""Checkpointing for iterative DataFrame algorithms. State survives executor loss and is deleted once superseded."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from zonepress.session import checkpoint_measuring, new_staging_path

# A checkpoint inherits its plan's size estimate, which a self-join squares. Staging resets it to the actual size.
PASSES_PER_ESTIMATE_CHECK = 9
# A loop that consumes another loop's output inherits an inflated estimate, so it may need an earlier reset.
MAX_ESTIMATE_DIGITS = 5000


def size_estimate_digits(rows: DataFrame) -> int:
    """Return the base-10 exponent of Spark's size estimate for ``rows``, or 0 if the estimate is a realistic size."""
    match = re.search(
        r"E\+(\d+) B", rows._jdf.queryExecution().optimizedPlan().stats().simpleString()
    )
    return int(match[1]) if match else 0


class LoopCheckpointer:
    """Checkpoints each iteration of a loop to shared storage, replacing the previous checkpoint.

    A loop therefore needs storage for only two iterations, however many it runs. The checkpointer deletes only its own
    output, and only after the next iteration is written. The latest result is retained; earlier ones must not be reused.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = None
        self._n_checkpoints = 0

    def checkpoint(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like :func:`zonepress.session.checkpoint_measuring`, but safe to call for any number of iterations."""
        checkpointed, metrics = checkpoint_measuring(rows, **aggregates)
        self._move_on_to(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self._n_checkpoints += 1
        skip_staging = (
            self._n_checkpoints % PASSES_PER_ESTIMATE_CHECK
            and size_estimate_digits(checkpointed) <= MAX_ESTIMATE_DIGITS
        )
        return checkpointed if skip_staging else self.stage(checkpointed), metrics

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` like :func:`zonepress.session.stage`, replacing the previous iteration's output."""
        staging_path = new_staging_path(self._spark, "pass")
        rows.write.parquet(staging_path)
        self._move_on_to(staging_path)
        return self._spark.read.schema(rows.schema).parquet(staging_path)

    def _move_on_to(self, new_path: str) -> None:
        if self._folder:
            old_path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
                self._folder
            )
            old_path.getFileSystem(
                self._spark._jsparkSession.sessionState().newHadoopConf()
            ).delete(old_path, True)
        self._folder = new_path
