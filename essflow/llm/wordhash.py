"""Vectorised 64-bit hashes of all words in a batch of texts."""

from __future__ import annotations

import numpy as np

BLOCK = 1 << 20
_random = np.random.default_rng(20)
_VALUES = _random.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POWERS: dict[str, np.ndarray] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64; kept for blocks of the usual size."""
    if len(_POWERS.get("up", ())) < length:
        size = max(length, BLOCK + 1)
        up, down = np.full(size, _BASE), np.full(size, _INVERSE)
        up[0] = down[0] = 1
        up, down = np.cumprod(up), np.cumprod(down)
        if size > 4 * BLOCK:
            return up, down
        _POWERS.update(up=up, down=down)
    return _POWERS["up"], _POWERS["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(texts: list[bytes], gap: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text number, and start and end byte in the text of every word of every text, in order.

    Words are runs of bytes not in ``gap``, which must hold the line feed; A-Z hash like a-z.
    """
    joined = b"\n".join(texts)
    begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))[:-1].astype(np.int64)
    data = np.frombuffer(joined, np.uint8)
    hashes, starts, ends, at = [], [], [], 0
    while at < len(data):
        stop = min(len(data), at + BLOCK)
        while stop < len(data) and not (gaps := gap[data[stop:stop + BLOCK]]).any():
            stop = min(len(data), stop + BLOCK)  # one word longer than a block
        if stop < len(data):
            stop += int(gaps.argmax())
        block = data[at:stop]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gap[block], [True]))))
        first, last = edges[::2], edges[1::2]
        up, down = _powers(len(block))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUES[block] * up[:len(block)], dtype=np.uint64)))
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + at)
        ends.append(last + at)
        at = stop
    if not hashes:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    start, end = np.concatenate(starts), np.concatenate(ends)
    text = np.searchsorted(begins, start, "right") - 1
    return np.concatenate(hashes), text, start - begins[text], end - begins[text]
