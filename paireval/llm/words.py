"""Words, shingles and character n-grams of whole texts, as 64-bit hashes in numpy.

Words are found bytewise in UTF-8, where all bytes of other than ASCII
characters are 128 or more. A-Z count as a-z. A word's hash is the sum of a
random number per byte times a power of an odd constant, which one running sum
gives for all words of a piece of text at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)

# What stands between words: white space, or all of ASCII but digits and letters.
SPACES = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
NOT_ALPHANUMERIC = (_CODES < 128) & ~(((_LOWER >= 97) & (_LOWER <= 122)) | ((_CODES >= 48) & (_CODES <= 57)))

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PIECE = 1 << 15  # numbers that fit a processor's cache


class Words(NamedTuple):
    """Words of several texts: hashes, byte ranges, and each text's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads differences in any bit of 64-bit numbers over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Words of the texts that `frames.text_bytes` gives; no word spans two texts."""
    n = len(data)
    gap = separators[data]
    edge = np.ones(n + 1, bool)
    edge[1:-1] = gap[:-1]
    edge[offsets] = True
    starts = np.flatnonzero(~gap & edge[:-1])
    edge[:-1] = gap
    edge[offsets] = True
    ends = np.flatnonzero(~gap & edge[1:]) + 1
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, n, _PIECE)), len(starts)))
    longest = max((int(ends[b - 1] - starts[a]) for a, b in zip(cuts[:-1], cuts[1:])), default=0)
    up, down = _powers(_BASE, longest), _powers(_INVERSE, longest)
    for a, b in zip(cuts[:-1], cuts[1:]):
        lo, hi = starts[a], ends[b - 1]
        total = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[lo:hi]] * up[: hi - lo], out=total[1:])
        hashes[a:b] = (total[ends[a:b] - lo] - total[starts[a:b] - lo]) * down[starts[a:b] - lo]
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, offsets))


def endings(data: np.ndarray, words: Words, size: int, kinds: int) -> np.ndarray:
    """A number below `kinds` for the last `size` bytes of each word."""
    h = np.zeros(len(words.ends), np.uint64)
    for i in range(1, size + 1):
        at = words.ends - i
        h = h * np.uint64(_BASE) + np.where(at >= words.starts, _BYTE_VALUES[data[np.maximum(at, 0)]] if len(data) else 0, np.uint64(0))
    return (mix(h) % np.uint64(kinds)).astype(np.int64)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive words (those across two texts included)."""
    size = max(0, len(hashes) - n + 1)
    out = np.full(size, n, np.uint64)
    for i, factor in enumerate(mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)):
        out += hashes[i : i + size] * factor
    return mix(out)


def range_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_BASE, len(hashes)), out=total[1:])
    return mix((total[ends] - total[starts]) * _powers(_INVERSE, len(hashes) + 1)[starts])


def shingle_set(hashes: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct n-word shingles of one text; fewer words form one shingle."""
    if len(hashes) == 0:
        return hashes
    return np.unique(grams(hashes, min(n, len(hashes))))


def character_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, sizes: tuple, bits: int):
    """Byte n-grams of words between edge marks, and whole words, as (feature, word) arrays.

    Features are numbers below 2**bits; `word` is the index of the word.
    """
    lengths = ends - starts + 2
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(starts)), lengths)
    within = np.arange(len(owner)) - first[owner]
    marked = (within == 0) | (within == lengths[owner] - 1)
    source = np.where(marked, 0, starts[owner] + within - 1)
    values = np.where(marked, np.uint64(77), _BYTE_VALUES[data[source]]) if len(owner) else np.zeros(0, np.uint64)
    left = lengths[owner] - within
    features, words = [], []
    for n in sizes:
        valid = np.flatnonzero(left >= n)
        gram = np.full(len(valid), n, np.uint64)
        for i in range(n):
            gram = gram * np.uint64(_BASE) + values[valid + i]
        features.append(mix(gram))
        words.append(owner[valid])
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _powers(_BASE, len(values)), dtype=np.uint64)])
    whole = (total[first + lengths] - total[first]) * _powers(_INVERSE, len(values) + 1)[first]
    features.append(mix(whole))
    words.append(np.arange(len(starts)))
    return (np.concatenate(features) >> np.uint64(64 - bits)).astype(np.int32), np.concatenate(words)
