import os

import pytest

from bayflow import sizing
from bayflow.schemas import ARCHIVE_SCHEMA, FREE, ID, OBJECT_ID
from bayflow.session import build_session
from bayflow.sources.dataset import table_path
from tests import awkward
from tests.builders import utc_time, make_df, reading, write_dataset


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession in a time zone with DST and a large UTC offset, to catch time-zone-dependent results.

    Codegen fallback is disabled, so compilation failures raise instead of silently using slow interpreted execution.
    """
    session = build_session(
        "bayflow-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.fallback": "false",
            "spark.sql.session.timeZone": "Australia/Adelaide",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class DataDirs(dict):
    """Maps dataset names to directories. Sample datasets are resolved lazily, when a test requests one."""

    _SAMPLES = {"tiny": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                f"Set TEST_DATA_DIR to the folder with {', '.join(self._SAMPLES.values())}",
                pytrace=False,
            )
        return f"{os.environ['TEST_DATA_DIR']}/{self._SAMPLES[name]}"


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> DataDirs:
    """Provide directories for the sample datasets, an edge-case dataset and a dataset of empty tables."""
    return DataDirs(
        awkward=write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables()),
        empty=write_dataset(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture
def many_readings(spark, tmp_path, monkeypatch) -> str:
    """Write 1,000 minutes of readings for 40 facilities across 40 files, with ``ROWS_PER_TASK`` lowered to 1,000."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    rows = [
        reading(
            utc_time(minute),
            **{
                ID: f"{facility_id:03d}",
                OBJECT_ID: str(facility_id),
                FREE: 1 + minute // 200,
            },
        )
        for minute in range(1000)
        for facility_id in range(40)
    ]
    make_df(spark, rows, ARCHIVE_SCHEMA).repartitionByRange(40, "date").write.parquet(
        table_path(tmp_path, "archive_readings")
    )
    return str(tmp_path)
