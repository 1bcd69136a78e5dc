"""Whole-batch text arithmetic: words, lines and hashes as numpy arrays.

A *chunk* is a run of consecutive texts of one Arrow batch, held as a single
array of UTF-8 bytes with offsets.  Working on chunks of about a megabyte keeps
the arrays in the processor's cache and the memory of a task small, however
long the batch or a single text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

# Odd multiplier of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

# White space that separates words: space, and tab to carriage return.
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(multiplier: int, length: int) -> np.ndarray:
    """Powers 0 .. length-1 of ``multiplier`` modulo 2**64, kept between calls."""
    table = _powers.get(multiplier)
    if table is None or len(table) < length:
        size = max(length, CHUNK_BYTES + 1)
        table = np.full(size, multiplier, dtype=np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if length <= 4 * CHUNK_BYTES:  # a giant text's table is not worth keeping
            _powers[multiplier] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _byte_values(lower: bool) -> np.ndarray:
    table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))
    if lower:
        table[ord("A"):ord("Z") + 1] = table[ord("a"):ord("z") + 1]
    return table


_EXACT, _LOWERED = _byte_values(False), _byte_values(True)


@dataclass
class Chunk:
    """Texts ``first`` to ``first + len(self)`` of a batch, as one byte array."""

    first: int
    data: np.ndarray
    offsets: np.ndarray
    lower: bool = False
    separators: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def _prefix(self) -> np.ndarray:
        """Running polynomial hash: entry i covers the first i bytes."""
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        values = (_LOWERED if self.lower else _EXACT)[self.data]
        values *= _power_table(_BASE, len(self.data) + 1)[: len(self.data)]
        np.cumsum(values, out=out[1:])
        return out

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the byte ranges; equal bytes give equal hashes."""
        spans = self._prefix[ends] - self._prefix[starts]
        spans *= _power_table(_INVERSE, len(self.data) + 1)[starts]
        return mix(spans)

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of all words; words never cross texts."""
        solid = ~(_SPACES if self.separators is None else self.separators)[self.data]
        before = np.empty_like(solid)
        before[:1] = False
        before[1:] = solid[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < len(solid)]
        before[edges] = False
        starts = np.flatnonzero(solid & ~before)
        after = np.empty_like(solid)
        after[-1:] = False
        after[:-1] = solid[1:]
        after[edges[edges > 0] - 1] = False
        return starts, np.flatnonzero(solid & ~after) + 1

    @cached_property
    def word_hashes(self) -> np.ndarray:
        return self.hashes(*self.words)

    @cached_property
    def word_offsets(self) -> np.ndarray:
        """Entry i is the number of words before text i."""
        return np.searchsorted(self.words[0], self.offsets)

    def owners(self, offsets: np.ndarray) -> np.ndarray:
        """Text number of each item, from per-text item offsets."""
        return np.repeat(np.arange(len(self)), np.diff(offsets))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-byte values over each text."""
        return sums(values, self.offsets)

    def windows(self, size: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words, and their per-text offsets.

        With ``whole_if_shorter``, a text of fewer words (but at least one)
        gives a single hash of its whole sequence.
        """
        words, bounds = self.word_hashes, self.word_offsets
        counts = np.diff(bounds)
        mixed = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
        for k in range(size):
            mixed *= np.uint64(_BASE)
            mixed += words[k: k + len(mixed)]
        runs = np.maximum(counts - size + 1, 0)
        offsets = np.concatenate([[0], np.cumsum(runs)])
        picks = np.arange(offsets[-1]) + np.repeat(bounds[:-1] - offsets[:-1], runs)
        found = mix(mixed[picks]) if len(picks) else np.zeros(0, dtype=np.uint64)
        if not whole_if_shorter:
            return found, offsets
        short = np.flatnonzero((counts > 0) & (counts < size))
        if not len(short):
            return found, offsets
        whole = np.empty(len(short), dtype=np.uint64)
        for i, text in enumerate(short):
            value = 0
            for word in words[bounds[text]: bounds[text + 1]].tolist():
                value = (value * _BASE + word) & 0xFFFFFFFFFFFFFFFF
            whole[i] = value
        found = np.insert(found, offsets[short], mix(whole))
        runs[short] = 1
        return found, np.concatenate([[0], np.cumsum(runs)])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of values given by offsets; empty groups give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    running = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=running[1:], dtype=kind)
    return running[offsets[1:]] - running[offsets[:-1]]


def chunks(
    texts: pa.Array | pa.ChunkedArray,
    lower: bool = False,
    separators: np.ndarray | None = None,
    size: int = CHUNK_BYTES,
) -> Iterator[Chunk]:
    """Cut a column of texts into chunks; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    content = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Chunk(first, content[bounds[first]: bounds[last]],
                    bounds[first: last + 1] - bounds[first], lower, separators)
        first = last
