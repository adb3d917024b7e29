"""Hashed words and word shingles of many texts at once, as ragged numpy arrays.

Words are runs of letters and digits after lower-casing; white space and ASCII
punctuation part them.  All texts of a batch lie end to end in one array, so no
step loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SEPARATES = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: Odd, so that it has an inverse modulo 2 ** 64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))
_BYTE_VALUES = np.random.default_rng(41).integers(1, 2 ** 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all (the finalizer of splitmix64)."""
    x = values.astype(np.uint64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base)]), dtype=np.uint64)


_CHUNK = 1 << 20
_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(_INVERSE, _CHUNK)

#: Bytes of text worked on at once (more only where one text is longer).
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text, so that memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """The hashed words of a batch of texts; text ``i`` has ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def hash_words(texts: pa.Array) -> Words:
    """The words of each text of a string array; null texts have none."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    _, offsets, data = lowered.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    if not len(lowered) or bounds[-1] == bounds[0]:
        return Words(np.zeros(0, np.uint64), np.zeros(len(lowered) + 1, np.int64))
    text = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~_SEPARATES[text]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]  # a text's first word does not go on from the text before
    starts = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    ends = np.flatnonzero(ends) + 1
    return Words(_hash_ranges(text, starts, ends), np.searchsorted(starts, bounds))


def _hash_ranges(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range, by differences of a running polynomial sum."""
    sums = np.empty(len(text) + 1, np.uint64)
    sums[0] = 0
    for at in range(0, len(text), _CHUNK):  # powers repeat after each chunk, so a range may not cross one
        part = text[at:at + _CHUNK]
        np.cumsum(_BYTE_VALUES[part] * _UP[:len(part)], dtype=np.uint64, out=sums[at + 1:at + 1 + len(part)])
    values = np.zeros(len(starts), np.uint64)
    factor = np.ones(len(starts), np.uint64)
    left, of = starts, np.arange(len(starts))
    while len(of):  # one turn for each chunk that the longest range touches
        stop = np.minimum(ends[of], (left // _CHUNK + 1) * _CHUNK)
        before = np.where(left % _CHUNK == 0, np.uint64(0), sums[left])
        values[of] += (sums[stop] - before) * _DOWN[left % _CHUNK] * factor[of]
        factor[of] *= _UP[stop - left]
        more = stop < ends[of]
        left, of = stop[more], of[more]
    return mix(values + (ends - starts).astype(np.uint64))


def hash_shingles(words: Words, size: int = SHINGLE_WORDS) -> Words:
    """The shingles of ``size`` words in a row; a text of fewer words is one shingle of all it has."""
    counts, total = words.counts, len(words.hashes)
    after = np.repeat(words.first[1:], counts) - np.arange(total)  # words from here to the text's end
    rolled = words.hashes.copy()
    for step in range(1, min(size, total)):
        factor = np.uint64(pow(int(_BASE), step, 2 ** 64))
        rolled[:-step] += words.hashes[step:] * factor * (after[:-step] > step)
    keep = after >= np.repeat(np.minimum(counts, size), counts)
    kept = np.maximum(counts - size + 1, np.minimum(counts, 1))
    return Words(mix(rolled[keep]), np.concatenate([[0], np.cumsum(kept)]))
