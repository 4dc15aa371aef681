"""Tokenizer, corpus and session fixtures for the text operator tests."""

import pytest
from tokenizers import Tokenizer

from geodispatch.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def plain_ids(vocabulary):
    """Return a reference encoder that tokenizes the full text in one call and appends the EOS token id."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="session")
def corpus(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session that keeps tiny tables in multiple partitions and small Arrow batches, with auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return session
