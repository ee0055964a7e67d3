"""Encoding whole texts with a tokenizer file, each distinct word once."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Words kept with their ids in each Python worker; beyond that it starts afresh.
CACHED_WORDS = 2_000_000
# A single space before other text begins a new piece in byte-level tokenizers, so a
# text may be cut there and its parts encoded apart.
_CUT = re.compile(r"(?= \S)")
# Where a space has no other text after it.
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
# Byte-level models spell bytes as characters: printing ones as themselves, the others
# in order from character 256 on.
_PRINTING = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLING = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTING)}
# The byte that each of these characters stands for.
BYTE_OF = {chr(_SPELLING.get(b, b)): b for b in range(256)}


class Encoder(dict):
    """Token ids of whole texts; maps the parts met so far to their ids, as bytes."""

    # These never share a token with a letter before them, so a word's ids serve with any.
    marks = ".,;:!?"

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        split = self.tokenizer.pre_tokenizer
        self.apart = (
            isinstance(split, ByteLevel)
            and split.use_regex
            and not split.add_prefix_space
            and self.tokenizer.normalizer is None
        )

    def parts(self, text: str) -> list[str]:
        """Parts that the tokenizer encodes as it would within the text."""
        if not self.apart:
            return [text]
        if "\0" in text or _LOOSE_SPACE.search(text):
            return _CUT.split(text)
        return text.replace(" ", "\0 ").split("\0")  # the same cuts, faster

    def encoded(self, part: str) -> bytes:
        if self.apart and part[1:].isalpha() and (part[0] == " " or part[0].isalpha()):
            # A single piece: the model alone gives its tokens.
            spelled = part.encode().decode("latin-1").translate(_SPELLING)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(self.marks)
        if self.apart and word != part and word[-1:].isalpha():
            return self[word] + self[part[len(word) :]]
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self.encoded(part)
        if self.apart:
            self[part] = found
        return found

    def ids(self, text: str | None) -> np.ndarray:
        """The text's token ids, as the tokenizer gives them for the whole text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.parts(text or ""))), np.uint32)


class SpanEncoder(Encoder):
    """The same for the characters that each token covers."""

    marks = ""  # places depend on what comes before

    def encoded(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).offsets, np.int32).tobytes()

    def spans(self, text: str | None) -> np.ndarray:
        """A row (first character, end) for each token of the text."""
        parts = self.parts(text or "")
        found = [self[part] for part in parts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        before = np.repeat(np.cumsum(lengths) - lengths, [len(x) // 8 for x in found])
        return np.frombuffer(b"".join(found), np.int32).reshape(-1, 2) + before[:, None]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return Encoder(path)


@lru_cache(maxsize=1)
def span_encoder(path: str) -> SpanEncoder:
    return SpanEncoder(path)
