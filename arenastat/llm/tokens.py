"""Byte-level BPE ids, as the vocabulary's own tokenizer file gives them.

The same vocabulary is read in two forms from one folder: ``NAME.json``, which
defines the ids, and ``NAME.tiktoken``, its merge ranks. Encoding by ranks gives
the same ids several times faster.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import tiktoken

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k"


def tokenizer_dir(folder: str | None = None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def encoder(folder: str, name: str = VOCABULARY) -> tiktoken.Encoding:
    """The encoding of one vocabulary, loaded once per process."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of ``text``. As in the tokenizer file, a special token's string gives its own id."""
    if any(token in text for token in encoding.special_tokens_set):
        return encoding.encode(text, allowed_special="all")
    return encoding.encode_ordinary(text)
