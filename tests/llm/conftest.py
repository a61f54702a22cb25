import pytest

from tests.llm.corpora import write_corpus, write_edge_case_corpus
from tests.support import read_records, sample_dir


@pytest.fixture(scope="session")
def sample_corpus():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def texts(corpus):
    """Return a (doc_id, text) pair for each document in the corpus."""
    return [(row["doc_id"], row["text"]) for row in read_records(corpus, "documents")]
