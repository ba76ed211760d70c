import os
from pathlib import Path

import pytest

from scorebox.models import expected_runs
from scorebox.session import build_session
from scorebox.sources.store import TableStore
from tests.awkward import awkward_tables
from tests.builders import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # US-ASCII is the default charset on a machine with no locale. Accented names must be preserved there too.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Path to the sample tables, sized so the default thresholds filter out some but not all players and venues."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def uncoalesced(spark):
    """A session with automatic broadcast joins and AQE partition coalescing disabled, to mimic large-table plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def few_trees(monkeypatch) -> None:
    """Reduce the GBT tree count for tests that do not depend on it. Accuracy and ranking tests use the full count."""
    monkeypatch.setitem(expected_runs.GBT_PARAMS, "maxIter", 15)
