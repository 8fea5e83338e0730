"""Words and word hashes, as the corpus operators share them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
#: carriage return.  ``bytes.split()`` without arguments splits UTF-8 text at exactly these.
WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"

#: Words whose hashes one Python worker remembers before it starts afresh.
CACHE_WORDS = 1_000_000


def utf8_values(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null becomes the empty text."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def parts_by_size(texts: list, size: int) -> Iterator[slice]:
    """Consecutive parts of a batch that hold about ``size`` characters or bytes each; a longer text is a part of its own."""
    start = held = 0
    for at, text in enumerate(texts):
        if held and held + len(text) > size:
            yield slice(start, at)
            start, held = at, 0
        held += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


class WordHashes(dict):
    """64-bit hash of each word, remembered per distinct word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
