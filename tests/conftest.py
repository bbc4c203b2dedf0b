"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.ordered import MAX_UNSPLIT_GROUP_ROWS_KEY
from tablewright.session import CHECKPOINT_DIR, build_session, setting
from tests.awkward_tables import write_edge_case_tables

DataFrameFactory = Callable[[str, Iterable[Sequence]], DataFrame]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tablewright-tests",
        "local[*]",
        {
            CHECKPOINT_DIR: str(base_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            # Keep the threshold low so that small test groups exercise large-group splitting.
            MAX_UNSPLIT_GROUP_ROWS_KEY: "64",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(sample_dir, data_dir)
    return data_dir


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> DataFrameFactory:
    """Return a factory that creates a DataFrame from a DDL schema and rows."""

    def create_df(ddl: str, rows: Iterable[Sequence]) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    return create_df


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark configs until the end of the test."""
    with ExitStack() as stack:

        def override_conf(settings: dict[str, str]) -> None:
            for name, value in settings.items():
                stack.enter_context(setting(spark, name, value))

        yield override_conf
