"""Tests that LoopCheckpointer retains only the latest iteration and deletes only data that it wrote."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows
from zonepress.operators.loops import (
    MAX_ESTIMATE_DIGITS,
    PASSES_PER_ESTIMATE_CHECK,
    LoopCheckpointer,
    size_estimate_digits,
)
from zonepress.session import get_shared_folder, stage


def list_staged_folders(spark) -> set[Path]:
    return {
        file.parent
        for file in Path(urlparse(get_shared_folder(spark)).path).rglob("part-*")
    }


def test_retains_only_latest_checkpoint_and_preserves_input(spark):
    df = input_df = stage(spark.range(0, 2, 1, 1))
    existing_folders = list_staged_folders(spark)
    checkpointer = LoopCheckpointer(spark)
    n_iterations = PASSES_PER_ESTIMATE_CHECK + 2
    for iteration in range(1, n_iterations + 1):
        df, metrics = checkpointer.checkpoint(
            df.selectExpr("id + 1 AS id"), lowest="min(id)"
        )
        assert metrics == {"lowest": iteration}
        assert len(list_staged_folders(spark) - existing_folders) == 1
    assert_rows(df, [(n_iterations,), (n_iterations + 1,)])
    assert_rows(input_df, [(0,), (1,)])


def test_failed_iteration_preserves_previous_result(spark):
    checkpointer = LoopCheckpointer(spark)
    df = checkpointer.stage(spark.range(0, 2, 1, 1))
    with pytest.raises(PySparkException, match="failed for the test"):
        checkpointer.stage(
            df.selectExpr("IF(id = 1, raise_error('failed for the test'), id) AS id")
        )
    assert_rows(df, [(0,), (1,)])


def test_size_estimates_stay_bounded_across_loops(spark):
    df, digit_counts = spark.range(0, 2, 1, 1), []
    for _ in range(15):
        df, _ = LoopCheckpointer(spark).checkpoint(df.join(df, "id"), n_rows="count(*)")
        digit_counts.append(size_estimate_digits(df))
    assert MAX_ESTIMATE_DIGITS / 4 < max(digit_counts) <= MAX_ESTIMATE_DIGITS
    assert_rows(df, [(0,), (1,)])
