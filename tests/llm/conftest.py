import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from wiretally.llm import frames
from wiretally.llm.session import prepare_session
from wiretally.llm.tokens import DEFAULT_TOKENIZER
from wiretally.session import scoped_settings


@pytest.fixture(scope="session")
def spark(spark):
    prepare_session(spark)
    return spark


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large input: no broadcasts or partition coalescing; groups span Arrow batches."""
    monkeypatch.setattr(frames, "fits_broadcast", lambda df: False)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with scoped_settings(spark, settings):
        yield
