"""Word splitting and hashing of one text with numpy, for use inside tasks.

Words are maximal runs of anything but ASCII white space (space and the
characters 9 to 13), with A-Z lower-cased. Equal words get equal 64-bit
hashes in every process.
"""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_LONGEST = 1 << 18


def _powers(base: int) -> np.ndarray:
    """Powers of an odd number modulo 2**64."""
    factors = np.full(_LONGEST, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS = _powers(_STEP)
_INVERSES = _powers(pow(_STEP, -1, 2**64))

# A random value for each byte; capital and small letters share theirs.
LETTERS = np.random.default_rng(20240).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
LETTERS[65:91] = LETTERS[97:123]
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    if not len(inside):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.concatenate([[0] * bool(inside[0]), edges, [len(inside)] * bool(inside[-1])]).astype(np.int64)
    return edges[::2], edges[1::2]


def hash_words(data: np.ndarray, starts: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the bytes of each run of ``inside``; ``starts`` has
    the runs' first positions."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    values = LETTERS[data] * inside
    if len(data) <= _LONGEST:
        return mix(np.add.reduceat(values * _POWERS[: len(data)], starts) * _INVERSES[starts])
    # A longer text is hashed in slices; a word that continues keeps its own count of positions.
    sums = np.zeros(len(starts), dtype=np.uint64)
    for begin in range(0, len(data), _LONGEST):
        part = values[begin : begin + _LONGEST]
        cuts = np.unique(np.concatenate([[begin], starts[(starts >= begin) & (starts < begin + len(part))]]))
        owners = np.maximum(np.searchsorted(starts, cuts, side="right") - 1, 0)
        back = np.array([pow(_STEP, begin - int(starts[k]), 2**64) for k in owners[:1]], dtype=np.uint64)
        shifts = np.concatenate([back, _INVERSES[cuts[1:] - begin]])
        np.add.at(sums, owners, np.add.reduceat(part * _POWERS[: len(part)], cuts - begin) * shifts)
    return mix(sums)


def as_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of the text; null is empty."""
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)


def word_hashes(text: str | None) -> np.ndarray:
    """Hash of every word of the text, in order."""
    data = as_bytes(text)
    inside = _IN_WORD[data]
    return hash_words(data, spans(inside)[0], inside)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, dtype=np.uint64)
    total = words[: len(words) - length + 1].copy()
    for k in range(1, length):
        total *= np.uint64(_STEP)
        total += words[k : len(words) - length + 1 + k]
    return mix(total)


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words; the whole
    sequence as one when the text has fewer words; empty without words."""
    words = word_hashes(text)
    return np.unique(sequence_hashes(words, min(length, len(words)))) if len(words) else words
