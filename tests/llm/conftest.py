import pytest

from lakewright.llm.jobs import load_tokenizer
from lakewright.llm.tokens import TextTokenizer
from tests.support import query


@pytest.fixture(scope="session")
def tokenizer() -> TextTokenizer:
    return load_tokenizer()


@pytest.fixture(scope="session")
def texts(data_dir) -> dict[int, str]:
    """Return document texts keyed and ordered by ID, with nulls replaced by empty strings."""
    table = query(
        data_dir,
        "SELECT doc_id, coalesce(text, '') AS text FROM documents ORDER BY doc_id",
    )
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
