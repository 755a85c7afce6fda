from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support.builders import write_tables
from zonepress.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("zonepress-tests", settings)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the path of the sample dataset. Set ``TEST_SAMPLE`` to test against a different directory."""
    return str(data_dir / os.environ.get("TEST_SAMPLE", "sf0.01"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes rows as input tables and returns their directory. Omitted tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("source"), **rows_by_table
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture(scope="module")
def run_ahead(request):
    """Run a function concurrently for all selected test cases in a module, since one small job leaves cores idle.

    The returned wrapper takes a case's parameters as keyword arguments and returns its result or raises its exception.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def submit_all(function):
        futures = {
            frozenset(case.items()): pool.submit(function, **case) for case in cases
        }
        return lambda **case: futures[frozenset(case.items())].result()

    yield submit_all
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def kept_plans(spark, monkeypatch) -> list[str]:
    """Capture the pre-execution physical plan of every DataFrame checkpointed or written during a test."""
    plans, dataframe_cls = [], type(spark.range(0))

    def with_plan_capture(method):
        return lambda df: plans.append(
            df._jdf.queryExecution().executedPlan().toString()
        ) or method(df)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", with_plan_capture(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(with_plan_capture(dataframe_cls.write.fget))
    )
    return plans


@pytest.fixture
def configure(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
