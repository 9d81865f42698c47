from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    create_local_session,
    sample_data_path,
)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize over the sample, edge-case and empty datasets. The edge-case run uses large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
