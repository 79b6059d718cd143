import pytest

from gapwright.llm import queries
from gapwright.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="session")
def piece_model():
    return resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="session")
def sample_texts(spark, sample):
    return dict(
        sorted(queries.read_documents(spark, sample).select("doc_id", "text").collect())
    )
