import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, note string, component_id long, size int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with extra columns whose names clash with those that the operators add."""
    def make(texts, lang=None, source=None):
        rows = [(i, t, lang[i] if lang else None, source[i] if source else None, "x", 5, 6) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)
    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
