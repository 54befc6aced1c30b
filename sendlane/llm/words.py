"""Hashes of white-space separated words and of their sequences, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
GROUP_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    space = np.zeros(256, dtype=bool)
    space[list(SPACES)] = True
    return codes, space


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _hashes_of_group(group: list[bytes]) -> Iterator[np.ndarray]:
    codes, space = _tables()
    data = np.frombuffer(b" ".join([b"", *group, b""]), dtype=np.uint8)
    # Each word is a difference of running sums of byte codes times powers, moved to the same power.
    size = max(2 * GROUP_BYTES, 1 << len(data).bit_length())
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes[data] * _powers(size, STEP)[: len(data)], dtype=np.uint64)])
    edges = np.flatnonzero(np.diff(space[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    hashes = mixed((sums[ends] - sums[starts]) * _powers(size, pow(STEP, -1, 1 << 64))[starts])
    firsts = np.cumsum([1, *(len(text) + 1 for text in group)])
    cuts = np.searchsorted(starts, firsts)
    for start, end in zip(cuts[:-1], cuts[1:]):
        yield hashes[start:end]


def word_hashes(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text, the 64-bit hashes of its words in order; the words are those of ``bytes.split()``."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text)
        if held > GROUP_BYTES:
            yield from _hashes_of_group(group)
            group, held = [], 0
    if group:
        yield from _hashes_of_group(group)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every ``length`` consecutive words."""
    count = max(len(words) - length + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        total = total * np.uint64(STEP) + words[i : i + count]
    return mixed(total)
