"""Tokenizing with a public byte-level BPE vocabulary given as a file of ranks."""

from __future__ import annotations

import base64
import os

import numpy as np

# Contractions, letters, digits, other marks (each with one space before), white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The vocabulary's one added token; its id follows the ranks.
END_OF_TEXT = "<|endoftext|>"

_loaded: dict = {}


def tokenizer(path: str):
    """The worker's encoder for a rank file, loaded once."""
    if path not in _loaded:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _loaded[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return _loaded[path]


def encode(path: str, texts: list[str], added: bool = False) -> list[np.ndarray]:
    """Unsigned 32-bit ids of each text. END_OF_TEXT is ordinary text unless ``added`` is set."""
    known = tokenizer(path)
    return [np.array(known.encode(text, allowed_special="all") if added and END_OF_TEXT in text else known.encode_ordinary(text), "<u4")
            for text in texts]


def default_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
