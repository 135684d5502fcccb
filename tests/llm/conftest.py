"""Tables of made-up rows for the corpus operators' tests."""

from __future__ import annotations

import os

import pytest

DOCUMENT = "doc_id long, text string"


@pytest.fixture
def docs(spark):
    return lambda rows: spark.createDataFrame(list(rows), DOCUMENT)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
