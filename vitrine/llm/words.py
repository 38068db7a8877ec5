"""Hashed words and shingles of Arrow text columns, computed in numpy.

Python-side operators read whole texts as Arrow batches.  Splitting them
into Python strings would cost far more than the work itself, so words are
found and hashed directly in the UTF-8 bytes of a batch: one prefix sum of
byte codes times powers of an odd base gives the 64-bit hash of any span.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, so that temporary
# arrays stay small whatever the batch size; one longer text is one slice.
SLICE_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_rng = np.random.default_rng(20240229)
_CODES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z hash like a-z
_STEPS = _rng.integers(1, 2 ** 63, 64, dtype=np.uint64) | np.uint64(1)

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
# Everything in ASCII that is neither a letter nor a digit; bytes of longer
# characters count as letters.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64, kept per process and grown on demand."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n + 1, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Finalizer that spreads the entropy of 64-bit hashes over all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds about ``slice_bytes`` of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; a null
    is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` neighbouring word hashes."""
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k:k + len(runs)] * _STEPS[k]
    return mix(runs)


class Words:
    """The words of several texts: ``hashes`` of all words in order, and
    ``offsets`` such that text i has words offsets[i] to offsets[i + 1]."""

    def __init__(self, texts: pa.Array, separators: np.ndarray = SPACES):
        raw, ends = utf8_bytes(texts)
        gap = np.ones(len(raw) + len(ends) + 1, bool)
        # One separator is put between texts, so no word runs across them.
        place = np.arange(len(raw)) + np.repeat(np.arange(1, len(ends)), np.diff(ends))
        gap[place] = separators[raw]
        edge = np.flatnonzero(gap[1:] != gap[:-1])
        start, stop = edge[0::2] + 1, edge[1::2] + 1
        text = np.searchsorted(ends + np.arange(len(ends)), start - 1, "right") - 1
        self.starts, self.stops = start - text - 1, stop - text - 1
        self.offsets = np.searchsorted(text, np.arange(len(ends)))
        values = _CODES[raw] * _power_table(_BASE, len(raw))[:len(raw)]
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        self.hashes = self.spans(self.starts, self.stops)

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hashes of the byte spans [start, stop)."""
        back = _power_table(_INVERSE, int(starts.max(initial=0)))[starts]
        return mix((self._sums[stops] - self._sums[starts]) * back + (stops - starts).astype(np.uint64))

    def shingles(self, width: int) -> Iterator[np.ndarray]:
        """Per text, the sorted distinct hashes of its runs of ``width`` words.
        A shorter text is one run; a text without words has none."""
        h = self.hashes
        runs = word_runs(h, width)
        for a, b in zip(self.offsets[:-1], self.offsets[1:]):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = (h[a:b] * _STEPS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
