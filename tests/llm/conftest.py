"""Shared Spark settings and tokenizer fixtures for the corpus tests."""

import pytest

from martwright.llm.queries import SENTENCEPIECE_MODEL_FILE
from martwright.llm.tokenizer_files import tokenizer_path
from tests.support import settings


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark):
    """Reduce the Arrow batch size so that small test tables also span multiple batches."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 97}):
        yield


@pytest.fixture(scope="session")
def piece_file():
    return tokenizer_path(SENTENCEPIECE_MODEL_FILE)
