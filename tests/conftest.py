from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from cinelake.cli import named_queries
from cinelake.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_dicts, write_tables

# Tests run thousands of tiny jobs, for which the optimising JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{tmp_dir}/warehouse",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cinelake-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session", params=["odd", "sample"])
def data_dir(request) -> str:
    """Return the input directory, parametrized over small generated edge-case tables and the sample tables."""
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("sample_data") / "sf0.01")


@pytest.fixture(scope="session")
def result_of(spark, data_dir, request) -> Callable[[str], list[dict]]:
    """Return a function that looks up result rows by query name.

    The selected queries run concurrently because small jobs leave most cores idle.
    """
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "result_of" in item.fixturenames
    }

    def run_query(name: str) -> list[dict]:
        return collect_dicts(named_queries()[name](spark, data_dir))

    with ThreadPoolExecutor(max_workers=5) as pool:
        futures = {name: pool.submit(run_query, name) for name in sorted(query_names)}
    return lambda name: futures[name].result()
