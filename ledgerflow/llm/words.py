"""Words of whole texts inside Arrow tasks.

A word is a run of characters other than ASCII white space. Texts are handled
as UTF-8 bytes: ``bytes.split`` splits at exactly that white space and
``bytes.lower`` changes exactly A to Z, so neither needs a regular expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
CACHED_WORDS = 250_000


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``, or one row."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


class Cache(dict):
    """Remembers a value for each word; when full, it forgets the words not used of late."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict = {}

    def missing(self, words: list) -> list:
        """The distinct words that have no value yet."""
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        new = {word for word in set(words) if word not in self}
        known = [word for word in new if word in self.older]
        self.update((word, self.older[word]) for word in known)
        return list(new.difference(known))


class WordCodes(Cache):
    """A 64-bit code for every word, the same in every process."""

    def of(self, words: list[bytes]) -> np.ndarray:
        self.update((word, xxhash.xxh3_64_intdigest(word)) for word in self.missing(words))
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes so that any of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """The code of every run of ``width`` words, in text order; a shorter text is one run."""
    if len(codes) == 0:
        return codes
    count = max(1, len(codes) - width + 1)
    out = np.zeros(count, np.uint64)
    for i in range(min(width, len(codes))):
        out = mix(out ^ codes[i:i + count]) + np.uint64(i + 1)
    return out
