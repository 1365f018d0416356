"""A byte-level BPE tokenizer that is loaded once and broadcast to the executors."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"

# The regex that byte-level tokenizers use to split text into pre-tokens.
PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A pre-token never spans a non-whitespace character and the whitespace that follows it. Splitting
# at these boundaries and encoding each segment yields the same ids as encoding the whole text.
SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)[ \t\n\r]")

_LONG_RUN_CHARS = 500


def _build_byte_decoder() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


class Encoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without adding special tokens.

    Most text is encoded with ``tiktoken``, which applies the same merges several times faster.
    Encoding falls back to ``tokenizers`` if the text contains an added token or a run of hundreds
    of characters with no safe split point.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json.encode()
        config = json.loads(tokenizer_json)
        byte_decoder = str.maketrans(_build_byte_decoder())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in self._added
        }

    # Each backend uses tens of megabytes per process, so both are initialized lazily.
    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_buffer(self._definition)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as unsigned 32-bit integers."""
        offsets = range(0, len(text) - _LONG_RUN_CHARS, _LONG_RUN_CHARS)
        has_long_run = not all(
            SAFE_SPLIT_PATTERN.search(text, offset, offset + _LONG_RUN_CHARS)
            for offset in offsets
        )
        if not text or has_long_run or any(token in text for token in self._added):
            return np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._merger.encode_to_numpy(text, disallowed_special=())


class BroadcastTokenizer:
    """Broadcasts a tokenizer (a few megabytes) so executors do not need a local copy of its file.

    ``path`` defaults to ``DEFAULT_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        with open(path, encoding="utf-8") as file:
            tokenizer_json = file.read()
        if not _is_plain_byte_level(tokenizer_json):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        # Broadcasts use standard pickle, which would serialize the encoder class only by reference.
        serialized_encoder = cloudpickle.dumps(Encoder(tokenizer_json))
        self._shared = spark.sparkContext.broadcast({"packed": serialized_encoder})

    def encoder(self) -> Encoder:
        """Return this process's encoder, cached for the lifetime of the broadcast."""
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = cloudpickle.loads(cache["packed"])
        return cache["encoder"]


def _is_plain_byte_level(tokenizer_json: str) -> bool:
    """Return whether ``SAFE_SPLIT_PATTERN`` is valid for a tokenizer and both backends will agree.

    The backends apply the same merges if token ids increase in merge order and every merged token
    encodes to itself.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    vocabulary = config["model"]["vocab"]
    if (
        any(config[step] for step in ("normalizer", "truncation", "padding"))
        or (pre_tokenizer.get("type"), config["model"]["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            t["lstrip"] or t["rstrip"] or " " in t["content"]
            for t in config["added_tokens"]
        )
    ):
        return False
    merged_tokens = [
        "".join(merge).replace(" ", "") for merge in config["model"]["merges"]
    ]
    ids = [vocabulary[token] for token in merged_tokens]
    model = Tokenizer.from_str(tokenizer_json).model
    return ids == sorted(set(ids)) and all(
        len(model.tokenize(token)) == 1 for token in merged_tokens
    )
