"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
#: How this vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(path: str | None = None) -> str:
    """`path`, or the vocabulary's rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def encoding(path: str) -> tiktoken.Encoding:
    """The encoder of this worker process, read on first use.

    Added tokens, such as the end of a text, are listed in the JSON file beside the rank file.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as vocabulary:
        added = json.load(vocabulary)["added_tokens"]
    if any(token[flag] for token in added for flag in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
    return tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={t["content"]: t["id"] for t in added})


def encode(text: str, path: str) -> np.ndarray:
    return np.array(encoding(path).encode(text, allowed_special="all"), np.uint32)
