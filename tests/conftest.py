import os
from pathlib import Path

import pytest

from indexframe.session import build_session
from tests.hostile_archive import write_fuzzed_archive

STORED_ARCHIVES = os.environ.get("TEST_ARCHIVES", "sf0.01 odd").split()


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=STORED_ARCHIVES)
def archive(request, data_root):
    """A standard archive and, if available, one with injected nulls and duplicates."""
    return get_stored_archive(data_root / request.param)


@pytest.fixture(scope="session")
def hostile_archive(spark, tmp_path_factory):
    return write_fuzzed_archive(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session", params=[*STORED_ARCHIVES, "hostile"])
def any_archive(request, data_root, hostile_archive):
    """Each stored archive, plus the small fuzzed archive generated for the test session."""
    is_fuzzed = request.param == "hostile"
    return (
        hostile_archive if is_fuzzed else get_stored_archive(data_root / request.param)
    )


def get_stored_archive(archive_dir):
    if archive_dir.name == "odd" and not archive_dir.is_dir():
        pytest.skip("there is no archive of odd rows")
    return str(archive_dir)
