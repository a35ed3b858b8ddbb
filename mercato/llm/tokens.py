"""Token ids of whole texts, with the ids of each distinct stretch kept for reuse.

Tokenizers that drop white space never join stretches separated by it, so a
text's ids are those of its stretches in a row.  Natural text repeats its
words: most stretches cost one dictionary lookup.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Stretches kept per Python worker; at the limit the store starts anew.
KEPT = 600_000

#: How the word tokenizer splits a lower-case stretch of Latin text (no digits beyond 0-9).
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|(?:[^\w\s]|_)+")
#: Stretches of ASCII and Latin letters, on which the pattern above agrees with the tokenizer's own.
_PLAIN = re.compile(r"[!-~À-ÖØ-öø-ž]+")


class WordTokenIds(dict):
    """Ids, as little-endian unsigned 32-bit numbers, of stretches without white space.

    Plain Latin stretches go straight to the tokenizer's model, word by word;
    all others, and those that could hold a special token, through the whole tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.parts: dict[str, bytes] = {}

    def __missing__(self, stretch: bytes) -> bytes:
        text = stretch.decode("utf-8", "replace")
        if "<|" not in text and _PLAIN.fullmatch(text) and _PLAIN.fullmatch(lower := text.lower()):
            ids = b"".join([self.parts.get(p) or self._part(p) for p in _PARTS.findall(lower)])
        else:
            ids = as_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) >= KEPT:
            self.clear()
        self[stretch] = ids
        return ids

    def _part(self, part: str) -> bytes:
        symbols = part if part.isascii() else self.byte_level.pre_tokenize_str(part)[0][0]
        ids = as_bytes([t.id for t in self.model.tokenize(symbols)])
        if len(self.parts) >= KEPT:
            self.parts.clear()
        self.parts[part] = ids
        return ids

    def of_text(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.split()))


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def word_token_ids(definition: str) -> WordTokenIds:
    """One store per Python worker, which outlives its tasks."""
    return WordTokenIds(definition)
