"""One Spark session for all tests, and the data folders that they share."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starcast.session import local_session
from tests.awkward import write_edge_case_tables
from tests.job_tables import TABLES_OF
from tests.support import Setup, data_folder, link_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with daylight saving, since no result may depend on the zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/Sao_Paulo",
        "spark.driver.memory": "6g",
    }
    session = local_session(8, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling(spark: SparkSession) -> SparkSession:
    """A session in which no table is small enough to broadcast, as on very large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def setups(spark, shuffling, small_data, awkward_data) -> dict[str, Setup]:
    """The awkward rows go through the plans for large data, the generated ones through the rest."""
    return {
        "generated": Setup(spark, small_data),
        "awkward": Setup(shuffling, awkward_data),
    }


@pytest.fixture(params=["generated", "awkward"])
def setup(request, setups) -> Setup:
    """Runs a test with each pair of a session and a data folder."""
    return setups[request.param]


@pytest.fixture(scope="module")
def running_jobs(request, setups, tmp_path_factory) -> Iterator[dict[tuple, Future]]:
    """Starts a module's jobs a few at a time: on small data one job cannot fill the cores."""
    root = tmp_path_factory.mktemp("jobs")

    def run(job, setup):
        folder = root / f"{job.__name__}-{Path(setup.data_dir).name}"
        own_tables = link_tables(setup.data_dir, folder, TABLES_OF[job.__name__])
        return job(setup.spark, own_tables).toArrow()

    cases = dict.fromkeys(
        (test.callspec.params["job"], setups[test.callspec.params["setup"]])
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    with ThreadPoolExecutor(6) as pool:
        yield {case: pool.submit(run, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(job, setup, running_jobs) -> pa.Table:
    """What the test's `job` returns in its `setup`."""
    return running_jobs[job, setup].result()
