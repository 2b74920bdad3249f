"""Fast token ids of whole texts from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE of this family cuts a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else the next one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Encoder:
    """Gives the ids that the tokenizer file defines, without added special tokens.

    Texts with the name of a special token go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        self.full = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        special = [t["content"] for t in parsed["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        letters = _byte_letters()
        ranks = {
            bytes(letters[c] for c in token): number
            for token, number in parsed["model"]["vocab"].items()
            if token not in special
        }
        self.plain = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.plain.encode_ordinary(text), np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if self.special.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._ids(text)


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker."""
    return Encoder(definition)
