import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from texts; its last columns clash with names that the operators use."""
    def make(texts, sources=None):
        rows = [(i, text, "en", (sources or ["a"] * len(texts))[i], len(text or ""), "own", True, 0.25) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def vocabulary(spark):
    from geopulse.llm.tokenization import Vocabulary

    return Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
