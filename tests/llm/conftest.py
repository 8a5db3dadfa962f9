"""Fixtures for corpus directories, the public vocabulary and an independent reference encoder."""

import os

import pytest
import tiktoken

from stridelake.llm import production
from stridelake.llm.bpe import SPLIT_PATTERN
from stridelake.llm.merge_replay import Merges


@pytest.fixture(params=["sample_folder", "odd_corpus"])
def corpus(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def merges() -> Merges:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the vocabularies.")
    return production.read_merges()


@pytest.fixture(scope="session")
def encoder(merges: Merges) -> tiktoken.Encoding:
    ranks = {token: rank for rank, token in enumerate(merges.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
