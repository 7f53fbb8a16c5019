"""Token ids of whole texts by a public byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# White space so long that matching the pattern could run out of stack, which happens near a million.
LONG_SPACE = 100_000
_LONG_SPACE = re.compile(r"(?<!\s)\s{%d}" % LONG_SPACE)


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable ones for themselves,
    the others by turns for the code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoding:
    """The vocabulary of a ``tokenizers`` JSON file, whose ids are also the ranks of its merges.

    ``tiktoken`` encodes most texts, several times faster. Texts that hold the string of a special
    token or very long white space go to ``tokenizers``, so that all ids are the ones it gives.
    """

    def __init__(self, path: str):
        letters = _byte_letters()
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.path = path
        self.added = [token["content"] for token in content.get("added_tokens", [])]
        ranks = {bytes(letters[c] for c in token): number for token, number in content["model"]["vocab"].items()
                 if token not in self.added}
        self.fast = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def complete(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added) or (len(text) >= LONG_SPACE and _LONG_SPACE.search(text)):
            return np.asarray(self.complete.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.asarray(self.fast.encode_to_numpy(text, disallowed_special=()), dtype="<u4")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> Encoding:
    return Encoding(path)


def token_ids(encoding: Encoding, text: str) -> np.ndarray:
    return encoding.ids(text)
