"""Token ids of texts, from a byte-level BPE vocabulary in a ``.tiktoken`` rank file.

Tokens added to the vocabulary, such as an end-of-text mark, are not in that
file. They come from the ``.json`` file of the same name beside it.
"""

from __future__ import annotations

import base64
import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY = "byte_bpe_50k.tiktoken"
# The vocabulary's own rule for cutting a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 300_000

# White space of at least this length is encoded apart: it would exhaust the splitter's stack.
LONG_SPACE = 4096
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_SPACE)
_LOOSE_SPACE = re.compile(r" (?=\s)")
_WORD_START = re.compile(r" (?=\S)")


class _Words(dict):
    """Ids of words that follow a space, encoded when first seen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.uncut = tiktoken.Encoding("uncut", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self.ids(" " + word)
        return ids

    def ids(self, text: str) -> bytes:
        ids, at = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= LONG_SPACE else ():
            # The last one belongs to what follows.
            end = space.end() - (space.end() < len(text))
            ids += self.encoding.encode_ordinary(text[at : space.start()]) + self.uncut.encode_ordinary(text[space.start() : end])
            at = end
        return np.array(ids + self.encoding.encode_ordinary(text[at:]), np.uint32).tobytes()


class TokenIds:
    """Encodes texts word by word.

    The vocabulary never merges across a space that starts a word, so a text's
    ids are those of its words in a row, and most words have been seen before.
    Added tokens are cut out first, and what lies between them is encoded alone.
    """

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = _Words(ranks)
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
            added = json.load(file)["added_tokens"]
        if any(token["lstrip"] or token["rstrip"] or token["single_word"] for token in added):
            raise ValueError(f"{path}: added tokens that depend on the text around them are not supported")
        self.added = {token["content"]: np.array([token["id"]], np.uint32).tobytes() for token in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(map(re.escape, longest_first))})")

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(token in text for token in self.added):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.cut.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        first, *rest = _WORD_START.split(text) if _LOOSE_SPACE.search(text) else text.split(" ")
        return self.words.ids(first) + b"".join(map(self.words.__getitem__, rest))


@lru_cache(maxsize=2)
def token_ids(folder: str | None = None) -> TokenIds:
    """The encoder of this process; ``folder`` defaults to the environment's ``TOKENIZER_DIR``."""
    return TokenIds(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
