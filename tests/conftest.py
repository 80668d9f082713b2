import os
from contextlib import contextmanager
from types import SimpleNamespace

import pytest

from tests.helpers import count_rows, parquet_files
from venuelake.session import build_session
from venuelake.sources.catalog import Catalog, Snapshot
from venuelake.sources.files import HadoopPath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Test data is tiny, so favour fast JIT compilation over optimized code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    # The embedded Derby test databases do not need crash durability.
    session.sparkContext.setSystemProperty("derby.system.durability", "test")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the sample data directory. Set TEST_DATA_SCALE to select another subdirectory of the data root."""
    return os.path.join(data_root, os.environ.get("TEST_DATA_SCALE", "sf0.01"))


@pytest.fixture(scope="session")
def small_data_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def catalog(spark, tmp_path) -> Catalog:
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that interrupts a job after it writes all its files but before it commits."""

    def raise_interrupted(*_):
        raise InterruptedError

    @contextmanager
    def interrupt_commit():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopPath, "publish_text", raise_interrupted)
            yield

    return interrupt_commit


@pytest.fixture
def traffic(monkeypatch):
    """Return a context manager that counts the rows in the catalog files opened and written within its block."""

    @contextmanager
    def track_io(catalog: Catalog):
        read_paths = set()
        existing_files = parquet_files(catalog.root)
        row_counts = SimpleNamespace()

        def read(snapshot, name, folders=None, original_read=Snapshot.read):
            read_paths.update(
                folder.path
                for folder in (snapshot.folders(name) if folders is None else folders)
            )
            return original_read(snapshot, name, folders)

        with monkeypatch.context() as patch:
            patch.setattr(Snapshot, "read", read)
            yield row_counts
        new_files = parquet_files(catalog.root) - existing_files
        row_counts.read, row_counts.written = count_rows(
            parquet_files(*read_paths) - new_files
        ), count_rows(new_files)

    return track_io
