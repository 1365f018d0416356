"""Fixtures: the operators' broadcast tokenizer and a reference encoder from ``tokenizers``."""

from __future__ import annotations

import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from starlode.llm.tokenizer import DEFAULT_FILE, BroadcastTokenizer


@pytest.fixture(scope="session")
def tokenizer(spark) -> BroadcastTokenizer:
    return BroadcastTokenizer(spark)


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    reference_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
