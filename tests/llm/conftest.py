"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(autouse=True)
def small_batches(configure):
    """Use small Arrow batches so that groups and documents span batch boundaries, as they do in a large corpus."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "97"})


@pytest.fixture(scope="session")
def tokenizers_folder() -> str:
    """The directory containing the tokenizer vocabulary files."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds the tokenizers' files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]
