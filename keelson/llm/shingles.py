"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

ODD = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles of the whole text.

    Words are separated by ASCII white space and compared with A-Z in lower case. A text with fewer
    words is one shingle; without words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    found = hashes[:len(words) - width + 1] + np.uint64(width)
    for k in range(1, width):
        found = (found ^ (found >> SHIFT)) * ODD + hashes[k:len(words) - width + 1 + k]
    return np.unique((found ^ (found >> SHIFT)) * ODD)
