import os
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.session import build_session
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone far from UTC to expose time-zone-dependent dates and arrival times.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def setting(spark):
    """Override Spark configuration for the duration of one test."""
    overridden_keys = []

    def set_conf(name: str, value) -> None:
        overridden_keys.append(name)
        spark.conf.set(name, value)

    yield set_conf
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture
def stop_once(monkeypatch):
    """Fail one commit to the named table after its rows are written but before they are visible.

    ``skip`` is the number of commits allowed to succeed first.
    """

    def inject_failure(name: str, skip: int = 0) -> None:
        original_publish = Table._publish
        commit_counter = count()

        def publish_or_fail(table: Table, **state) -> None:
            if (
                table.spec.name == name
                and "folders" in state
                and next(commit_counter) == skip
            ):
                raise OSError(f"stopped before {name} changed")
            original_publish(table, **state)

        monkeypatch.setattr(Table, "_publish", publish_or_fail)

    return inject_failure
