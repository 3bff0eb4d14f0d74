"""Shared fixtures: a local Spark session, the sample data and a small edge-case map dataset."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from terranest.catalog import get_named_queries
from terranest.runtime.session import build_session
from tests.odd_world import generate_edge_case_tables
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On tiny datasets the optimising JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large, fractional-hour UTC offset so that jobs relying on the session time zone fail.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=int(os.environ.get("ODD_WORLD_SEED", "1")))


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a query result future for each selected test in a module parametrised by ``name`` and ``folder``.

    Small queries spend most of their time in planning, so several run concurrently.
    """

    def run_query(name: str, folder: str):
        return get_named_queries()[name](spark, folder).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (p["name"], p["folder"]): pool.submit(
            run_query, p["name"], request.getfixturevalue(p["folder"])
        )
        for p in selected_params
    }
    pool.shutdown(cancel_futures=True)
