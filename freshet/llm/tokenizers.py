"""Public tokenizer files, opened once per Python worker."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable
from functools import lru_cache

import tiktoken

#: How the rank files split text before merging bytes.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same for texts without two neighbouring white-space characters. It has no
#: look-ahead, so it runs as a plain automaton, about twice as fast.
_SINGLE_SPACE_PATTERN = SPLIT_PATTERN.replace(r"|\s+(?!\S)|\s+", r"|\s")
_SPACE_RUN = re.compile(r"\s\s")


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def rank_encoder(path: str) -> Callable[[str], list[int]]:
    """Encoder of ordinary text (control strings included) for a ``.tiktoken`` file."""
    full, single = (tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=load_ranks(path), special_tokens={})
                    for pattern in (SPLIT_PATTERN, _SINGLE_SPACE_PATTERN))
    return lambda text: (full if _SPACE_RUN.search(text) else single).encode_ordinary(text)
