"""Tests that apply to every registered job."""

import pytest

from tests.support.builders import write_tables
from zonepress.jobs import JOBS


@pytest.fixture(scope="module")
def result_on_empty_tables(spark, tmp_path_factory, run_ahead):
    source_dir = write_tables(tmp_path_factory.mktemp("nothing"), enum_code=[])
    return run_ahead(lambda name: JOBS[name](spark, source_dir).collect())


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(result_on_empty_tables, name):
    assert result_on_empty_tables(name=name) == []
