"""Shared SparkSession for all tests, and fixtures for overriding its configuration."""

import contextlib
import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import write_edge_case_tables
from tripmill.session import BROADCAST_ROWS_KEY, TASK_ROWS_KEY, build_session
from tripmill.storage.folder import TableFolder
from tripmill.storage.report import Report
from tripmill.storage.workspace import CHECKPOINT_DIR_KEY

# Disable Hypothesis deadlines because every generated example runs Spark jobs.
settings.register_profile(
    "spark",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect any result."""
    conf = {
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def folder(spark, tmp_path):
    return TableFolder(spark, tmp_path / "tables")


@pytest.fixture
def report(folder):
    return Report(folder)


@pytest.fixture
def stop_before_notes(monkeypatch):
    """Return a context manager that interrupts a folder update after it writes its files but before it commits."""

    def raise_interrupted(*args):
        raise InterruptedError

    @contextlib.contextmanager
    def interrupt_before_commit(folder):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(folder, "write_note", raise_interrupted)
            yield

    return interrupt_before_commit


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session configuration until the end of the test."""
    with contextlib.ExitStack() as stack:

        def set_conf(overrides):
            for key, value in overrides.items():
                previous_value = spark.conf.get(key, None)
                if previous_value is None:
                    stack.callback(spark.conf.unset, key)
                else:
                    stack.callback(spark.conf.set, key, previous_value)
                spark.conf.set(key, str(value))

        yield set_conf


@pytest.fixture
def as_if_large(configure):
    """Force the large-input code paths by disabling broadcasts and limiting the rows sorted per task."""
    configure(
        {
            BROADCAST_ROWS_KEY: 0,
            TASK_ROWS_KEY: 3,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
