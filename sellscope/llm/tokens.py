"""Token ids of whole texts by the byte-level vocabulary ``byte_bpe_50k``.

The vocabulary comes as a rank file, which a fast encoder reads, and as a JSON file for the
``tokenizers`` library. Both give the same ids. The fast encoder gives up on some texts, such as
those with a very long run of white space; the library then encodes them.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule that belongs to the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=4)
def fast_encoding(folder: str, marks: bool) -> tiktoken.Encoding:
    """The vocabulary by its rank file; with ``marks``, added tokens of the JSON file count too."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added if marks else {})


@lru_cache(maxsize=4)
def _library(folder: str, marks: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not marks
    return tokenizer


def text_ids(text: str, folder: str, marks: bool = True) -> np.ndarray:
    """Token ids of a whole text.

    An added token that is written out in the text gets its own id; without ``marks`` it is
    ordinary text.
    """
    try:
        return fast_encoding(folder, marks).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_library(folder, marks).encode(text, add_special_tokens=False).ids, np.uint32)
