"""Word shingles of a text and their fast similarity sketch.

A sketch has ``SKETCH_SIZE`` coordinates.  In round ``i`` every element is hashed
to one bin and one value; a bin keeps the smallest value of the first round that
reaches it.  After ``SKETCH_SIZE`` rounds, round ``SKETCH_SIZE + b`` places all
elements in bin ``b``, so every coordinate is filled for any non-empty set.  Two
sets agree in a coordinate with probability equal to their Jaccard similarity, and
the number of agreeing coordinates concentrates like that of independent draws.
Sets of a few hundred elements need only one or two rounds, not one pass per
coordinate as in plain MinHash.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
SKETCH_BITS = 7
SKETCH_SIZE = 1 << SKETCH_BITS
#: Elements times rounds that are hashed in one go: enough to fill all bins most of the time.
FILL = 8 * SKETCH_SIZE

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BIN_STARTS = np.arange(SKETCH_SIZE, dtype=np.uint64) << np.uint64(64 - SKETCH_BITS)
_WORD_FACTORS = (np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are split at ASCII white space after lower-casing A-Z.  A text with one
    to four words has its whole sequence as one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    total = np.full(n, np.uint64(width))
    for k in range(width):
        total += mix(hashes[k:k + n] * _WORD_FACTORS[k])
    return np.unique(mix(total))


def sketch(elements: np.ndarray) -> np.ndarray:
    """The ``SKETCH_SIZE`` coordinates of a non-empty set of 64-bit hashes."""
    out = np.zeros(SKETCH_SIZE, np.uint64)
    empty = np.ones(SKETCH_SIZE, bool)
    step = max(1, min(SKETCH_SIZE, FILL // len(elements)))
    for first in range(0, SKETCH_SIZE, step):
        rounds = np.arange(first, min(first + step, SKETCH_SIZE), dtype=np.uint64)
        drawn = mix(elements[None, :] + (rounds[:, None] + np.uint64(1)) * _STEP)
        # Ordered by bin, then round, then value: the first entry of a bin is its coordinate.
        low = np.uint64(64 - SKETCH_BITS)
        keyed = ((drawn >> low) << low) | (rounds[:, None] << np.uint64(49)) | ((drawn << np.uint64(SKETCH_BITS)) >> np.uint64(15))
        keyed = np.sort(keyed, axis=None)
        at = np.minimum(np.searchsorted(keyed, _BIN_STARTS), len(keyed) - 1)
        found = empty & ((keyed[at] >> low) == np.arange(SKETCH_SIZE, dtype=np.uint64))
        out[found] = keyed[at][found]
        empty &= ~found
        if not empty.any():
            return out
    bins = np.flatnonzero(empty)
    steps = (bins + SKETCH_SIZE + 1).astype(np.uint64) * _STEP
    for b, step in zip(bins, steps.reshape(-1, 1)):
        out[b] = mix(elements + step).min()
    return out
