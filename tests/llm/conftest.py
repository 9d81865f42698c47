import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_PAGES,
    QUESTION,
    write_corpus,
)
from tests.support import sample_data_path


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    benchmark = [(1, QUESTION), (1, QUESTION), (2, None), (3, ""), (None, "too short")]
    labels = [(6, 1), (6, 0), (7, 1), (9, 0), (10, 0), (11, None), (None, 1), (999, 1)]
    return write_corpus(
        tmp_path_factory.mktemp("awkward"),
        EDGE_CASE_DOCUMENTS,
        EDGE_CASE_PAGES,
        benchmark,
        labels,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus_dir(request) -> str:
    """Parametrize over the sample, edge-case and empty corpora. The edge-case run uses large-table query plans."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_corpus")
