"""64-bit hashes of all words of a text at once."""

from __future__ import annotations

import numpy as np

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# A random value per byte, the same for A-Z and a-z.
_LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)
_LETTERS[ord("A") : ord("Z") + 1] = _LETTERS[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(1 << 10, _BASE, np.uint64))


# Texts are hashed in parts of about this many bytes, so that a long one needs little memory.
_PART = 1 << 16


def hash_words(text: str | None) -> np.ndarray:
    """The hash of each word, words being parted by ASCII white space and A-Z taken as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if len(data) <= _PART:
        return _hash_part(data)
    found, start = [], 0
    while start < len(data):
        stop = start + _PART
        # A part ends at white space; a word that is longer than a part makes its part longer.
        while stop < len(data) and not len(ends := np.flatnonzero(_SPACE[data[stop : stop + _PART]])):
            stop += _PART
        stop = stop + int(ends[0]) if stop < len(data) else len(data)
        found.append(_hash_part(data[start:stop]))
        start = stop
    return np.concatenate(found)


def _hash_part(data: np.ndarray) -> np.ndarray:
    visible = np.flatnonzero(~_SPACE[data])
    if not len(visible):
        return np.zeros(0, np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(visible) > 1]))
    lengths = np.diff(np.append(starts, len(visible)))
    powers = _POWERS if lengths.max() <= len(_POWERS) else np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(len(visible)) - np.repeat(starts, lengths)
    summed = np.add.reduceat(_LETTERS[data[visible]] * powers[place], starts)
    summed ^= summed >> np.uint64(32)
    summed *= np.uint64(0xD6E8FEB86659FD93)
    return summed ^ summed >> np.uint64(32)
