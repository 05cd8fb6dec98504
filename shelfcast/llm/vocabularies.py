"""Load public tokenizer files. They are read on the driver and then broadcast."""

from __future__ import annotations

import base64
import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import regex
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern that the public byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in $TOKENIZER_DIR."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()


class BytePairTokenizer:
    """A lossless byte-level BPE tokenizer without special tokens.

    Loads either a tiktoken ranks file or a JSON file from the ``tokenizers`` library.
    """

    def __init__(
        self,
        path: str | None = None,
        pattern: str = SPLIT_PATTERN,
        default_name: str = "byte_bpe_50k.tiktoken",
    ):
        data = read_vocabulary(path, default_name)
        self.ranks = (
            _parse_json_ranks(data)
            if data.startswith(b"{")
            else _parse_tiktoken_ranks(data)
        )
        self.n_ids = max(self.ranks.values()) + 1
        self.pattern = pattern

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """The byte length of each token, indexed by ID."""
        sizes = np.zeros(self.n_ids, np.int32)
        sizes[list(self.ranks.values())] = list(map(len, self.ranks))
        return sizes

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text into token IDs."""
        try:
            return self._splitting.encode_to_numpy(text, disallowed_special=()).view(
                np.int32
            )
        except ValueError:
            # tiktoken's regex engine hits its limit on a million consecutive whitespace characters.
            words = regex.findall(self.pattern, text)
            return np.concatenate(
                [self._merging.encode_ordinary(word) for word in words]
            )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs into text."""
        return self._splitting.decode(ids.tolist())

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return self._encoding(self.pattern)

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=self.ranks, special_tokens={}
        )


def _parse_tiktoken_ranks(data: bytes) -> dict[bytes, int]:
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, data.splitlines())
    }


def _parse_json_ranks(data: bytes) -> dict[bytes, int]:
    """Parse token ranks from a ``tokenizers`` JSON file.

    Printable Latin-1 bytes are stored as themselves, and other bytes as code points from U+0100.
    """
    config = json.loads(data)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_standard_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard_split
    ):
        raise ValueError(
            "the tokenizer must be byte-level, and split unchanged text as usual"
        )
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(merged_tokens, key=model["vocab"].get):
        raise ValueError("the tokenizer's ids must rise in the order of its merges")
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    unicode_to_byte = dict(enumerate(unprintable, start=256))
    tokens = merged_tokens + [token for token in model["vocab"] if len(token) == 1]
    return {
        token.translate(unicode_to_byte).encode("latin-1"): model["vocab"][token]
        for token in tokens
    }
