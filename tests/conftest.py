from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from tests.awkward_archive import write_edge_case_archive
from tests.support import write_archive
from tillhouse.parallel import side_by_side
from tillhouse.session import build_session
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The test data is tiny, so a compact heap is faster than a large one.
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn512m",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # Results must not depend on the session time zone, so use one that observes DST and is
        # neither UTC nor the business time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory) -> str:
    return write_edge_case_archive(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session")
def empty_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def run_ahead(request, spark):
    """Yield a helper that submits a function for each selected test case in the module.

    The helper returns futures keyed by test name. A query on a few rows uses only one core, so
    several run concurrently, each in its own session.
    """
    cases = [item for item in request.session.items if item.module is request.module]
    with side_by_side(spark, at_once=4) as submit:
        yield lambda func: {
            case.name: submit(partial(func, spark.newSession(), **case.callspec.params))
            for case in cases
        }


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def many_partitions(spark):
    """Disable partition coalescing and automatic broadcast joins to mimic large-data plans."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def with_stops(monkeypatch):
    """Return a runner that interrupts a job right after it first publishes each table.

    The runner retries the job until it completes and returns the number of interruptions.
    """
    original_write = Table.write

    def run_with_interruptions(job) -> int:
        interrupted_paths = set()

        def write_then_interrupt(table, *args, **kwargs):
            published = original_write(table, *args, **kwargs)
            if published and table.path not in interrupted_paths:
                interrupted_paths.add(table.path)
                raise InterruptedError("stopped by the test")
            return published

        with monkeypatch.context() as patch:
            patch.setattr(Table, "write", write_then_interrupt)
            while True:
                n_interruptions = len(interrupted_paths)
                try:
                    job()
                    return n_interruptions
                except Exception as exc:
                    if "stopped by the test" not in str(exc):
                        raise

    return run_with_interruptions
