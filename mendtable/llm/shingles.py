"""Word shingles as 64-bit hashes, computed in NumPy over whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd

#: Odd 64-bit multipliers, one for each place in a shingle.
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                    0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def shingle_set(text: bytes | None, width: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all ``width``-word shingles of a UTF-8 text.

    Words are runs of bytes other than space and 0x09-0x0D, with A-Z lower-cased.  A text of fewer
    words gives one hash of its whole word sequence; null or no words give an empty array.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    cells = np.empty(len(words), dtype=object)
    cells[:] = words
    hashes = pd.util.hash_array(cells, categorize=False)
    span = min(width, len(words))
    n = len(words) - span + 1
    mixed = np.full(n, span, np.uint64)
    for i in range(span):
        mixed += hashes[i:i + n] * _PLACES[i]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _PLACES[1]
    mixed ^= mixed >> np.uint64(32)
    mixed.sort()
    return mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))]
