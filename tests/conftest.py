import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from countywise.jobs import JOBS
from countywise.operators import ordered
from countywise.session import build_session
from tests.support import Inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Test jobs are too short to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        # Let tests that run the same job share its generated code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        # Results must not depend on the time zone, so use one with a DST change in the sample data.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_slices():
    """Lower the minimum slice size so that small test tables are split like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SLICE_ROWS", 16)
        yield


@pytest.fixture(scope="module")
def job_rows(spark, request):
    """Yield a function returning a job's rows for an input folder, for tests parametrized by ``name``.

    Small jobs are dominated by single-threaded query planning, so the first call for a folder
    submits all of the module's selected jobs for that folder to a small thread pool.
    """
    tests = [item for item in request.session.items if "job_rows" in item.fixturenames]
    job_names = dict.fromkeys(
        t.callspec.params["name"] for t in tests if t.module is request.module
    )
    pool = ThreadPoolExecutor(5)

    def run_job(name: str, folder: str):
        return JOBS[name](spark, folder).toArrow()

    @cache
    def submit_jobs(folder: str) -> dict[str, Future]:
        return {name: pool.submit(run_job, name, folder) for name in job_names}

    yield lambda name, folder: submit_jobs(folder)[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, samples) -> str:
    """Parametrize over the standard sample tables and a variant with more nulls and duplicates."""
    folder = samples / request.param
    if request.param == "odd" and not folder.exists():
        pytest.skip("there is no copy with odd rows")
    return str(folder)


@pytest.fixture
def inputs(tmp_path) -> Inputs:
    return Inputs(tmp_path / "in")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
