"""Words and runs of words as numbers, for tasks that work on a batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

# Characters of text that a task turns into numbers at a time.
PORTION = 2 << 20
LONGEST = 16

_random = np.random.default_rng(41)


def _odd(n: int) -> np.ndarray:
    return _random.integers(1, 2**62, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


_BYTE, _PLACE, _BASE = _odd(256), _odd(LONGEST), int(_odd(1)[0])
_INVERSE = pow(_BASE, -1, 2**64)


def portions(batches: Iterator[pd.DataFrame], size: int = PORTION) -> Iterator[pd.DataFrame]:
    """The rows of all batches in pieces whose texts together are about ``size`` characters long, or one text."""
    for batch in batches:
        end = batch.text.str.len().fillna(0).cumsum().to_numpy(np.int64)
        for _, part in batch.groupby(end // size, sort=False):
            yield part.reset_index(drop=True)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, one to one."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers_of: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers. Those for a usual portion are computed once."""
    known = _powers_of.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * PORTION), base, np.uint64)
        known[:1] = 1
        np.cumprod(known, out=known)
        if n <= 4 * PORTION:
            _powers_of[base] = known
    return known[:n]


class Words:
    """All words of some texts in turn: where each begins and ends in ``data``, its hash, and the number of its text.

    Words are what the bytes in ``space`` separate.
    """

    def __init__(self, texts: Iterable[bytes], space: bytes = b" \t\n\v\f\r"):
        texts = list(texts)
        self.data = space[:1].join([b"", *texts, b""])
        codes = np.frombuffer(self.data, np.uint8)
        gap = np.isin(np.arange(256), list(space))[codes]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.start, self.end = edge[::2], edge[1::2]
        sums = np.cumsum(_BYTE[codes] * _powers(_BASE, len(codes)))
        length = (self.end - self.start).astype(np.uint64)
        self.hash = scramble((sums[self.end - 1] - sums[self.start - 1]) * _powers(_INVERSE, len(codes))[self.start] + length)
        first = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.lengths = np.diff(np.searchsorted(self.start, first))
        self.text = np.repeat(np.arange(len(texts)), self.lengths)

    def __len__(self) -> int:
        return len(self.start)

    def place(self) -> np.ndarray:
        """Number of each word in its text."""
        return np.arange(len(self)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)

    def runs(self, n: int) -> np.ndarray:
        """Hash of every run of ``n`` words, those that cross texts included."""
        total = np.full(max(0, len(self) - n + 1), n, np.uint64)
        for k in range(n):
            total += self.hash[k:len(total) + k] * _PLACE[k]
        return scramble(total)

    def inside(self, n: int) -> np.ndarray:
        """First words of the runs of ``n`` words that lie in one text."""
        return np.flatnonzero(self.text[n - 1:] == self.text[:max(0, len(self) - n + 1)])
