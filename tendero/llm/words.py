"""Hash the words of a text with numpy, without making a Python object per word.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D)
in the UTF-8 text.  The letters A to Z hash like a to z; no other letter is
folded.  Two words hash alike when they are equal after that folding (64-bit
hashes; a chance collision has probability about 2**-64 per pair).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def draws(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random unsigned 64-bit numbers for ``seed``."""
    step = np.uint64(0x9E3779B97F4A7C15)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) * step)


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUE = draws(1, 256)
_BYTE_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BYTE_VALUE[_SPACE] = 0
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _powers(n: int, known: list = [np.ones(1, np.uint64)]) -> np.ndarray:
    """The first ``n`` powers of the hash base, kept between calls up to one block's length."""
    if len(known[0]) >= n:
        return known[0]
    more = np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _BASE)]), dtype=np.uint64)
    if n <= BLOCK_BYTES:
        known[0] = more
    return more


def blocks(text: str | None) -> Iterator[np.ndarray]:
    """The text's bytes in pieces of about a megabyte that end where a word ends."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_SPACE[data[end:end + BLOCK_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + BLOCK_BYTES, len(data))
        yield data[at:end]
        at = end


def _spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[True], _SPACE[data], [True]]).astype(np.int8))
    return np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)


def word_hashes(text: str | None, prefix: int | None = None) -> np.ndarray:
    """One hash per word, in order; with ``prefix``, of each word's first ``prefix`` bytes."""
    out = [np.zeros(0, np.uint64)]
    for data in blocks(text):
        starts, ends = _spans(data)
        if not len(starts):
            continue
        data, starts, length = data[starts[0]:], starts - starts[0], ends - starts
        longest = int(length.max())
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        np.minimum(place, longest - 1, out=place)
        value = _BYTE_VALUE[data] * _powers(longest)[place]
        if prefix:
            value[place >= prefix] = 0
            length = np.minimum(length, prefix)
        sums = np.add.reduceat(value, starts)
        out.append(mix(sums + length.astype(np.uint64)))
    return np.concatenate(out)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.

    A text with fewer words is one shingle made of all of them; a text without
    words, or a null one, has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k, factor in enumerate(draws(2, size) | np.uint64(1)):
        total += mix(words[k:len(words) - size + 1 + k] + np.uint64(k)) * factor
    return np.unique(mix(total + np.uint64(size)))
