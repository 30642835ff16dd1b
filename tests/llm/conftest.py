"""Fixtures for the corpus operator tests."""

import os
import random
from collections.abc import Iterator

import pytest
from sentencepiece import SentencePieceProcessor

from strongroom.llm.inputs import PIECE_MODEL_FILE
from strongroom.session import settings
from tests.llm.support import NO_BROADCAST_CONF


@pytest.fixture
def rng() -> random.Random:
    return random.Random(11)


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def library() -> SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    return SentencePieceProcessor(model_file=path)
