import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, read_rows, write_corpus


@pytest.fixture(scope="session")
def corpus(tiny, tmp_path_factory) -> str:
    """An input directory with the smallest sample corpus, its benchmark, and the edge-case rows."""
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        read_rows(tiny) + EDGE_CASE_ROWS,
        read_rows(tiny, "benchmark"),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"), [])
