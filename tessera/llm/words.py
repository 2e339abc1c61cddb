"""Words, shingles and their hashes, computed for whole Arrow batches at once.

A word is a run of bytes other than space and the five ASCII controls tab to
carriage return.  Texts are UTF-8, so this equals a split on those six
characters.  All functions work on one *slice*: the texts of some consecutive
rows, laid end to end in one byte array, with ``offsets`` marking where each
text starts.  Slices are a few megabytes, whatever the size of the batch, so
temporary arrays stay small; only a single longer text makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32

_C1 = np.uint64(0xBF58476D1CE4E5B9)
_C2 = np.uint64(0x94D049BB133111EB)
_STEP = 0x9E3779B97F4A7C15
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


@dataclass
class TextSlice:
    """Texts of the rows ``first`` to ``last`` (exclusive) of a batch."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int | None = None) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``slice_bytes`` and at most ``slice_rows``; a null counts as an empty text."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    if len(column) == 0:
        return
    _, ends, values = column.buffers()
    ends = np.frombuffer(ends, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column), first + (slice_rows or len(column)))
        yield TextSlice(first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first])
        first = last


def fold_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z."""
    return _FOLD[data]


def runs(is_member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of member bytes, none crossing a text border, and each text's first run."""
    starts = is_member.copy()
    ends = is_member.copy()
    starts[1:] &= ~is_member[:-1]
    ends[:-1] &= ~is_member[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(is_member))]
    starts[borders] = is_member[borders]
    ends[borders - 1] = is_member[borders - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words in byte positions, and for each text the index of its first word."""
    return runs(~_SPACE[data], offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    h = (h ^ (h >> np.uint64(30))) * _C1
    h = (h ^ (h >> np.uint64(27))) * _C2
    return h ^ (h >> np.uint64(31))


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each run, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64) ^ (lanes[starts] & _MASKS[np.minimum(left, 8)]) * np.uint64(_STEP))
    rest = np.flatnonzero(left > 8)
    done = 8
    while len(rest):
        lane = lanes[starts[rest] + done] & _MASKS[np.minimum(left[rest] - done, 8)]
        h[rest] = mix((h[rest] + np.uint64(_STEP)) ^ lane)
        done += 8
        rest = rest[left[rest] > done]
    return h


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``length`` consecutive word hashes, built by doubling shorter runs.

    Entry ``i`` covers words ``i`` to ``i + length - 1`` of the slice, also
    where that crosses a text border; the caller keeps the starts it wants.
    """
    if len(words) < length:
        return np.empty(0, np.uint64)
    base = (_STEP + 2 * seed) | 1
    power = lambda n: np.uint64(pow(base, n, 1 << 64))
    part, part_len, out, out_len, bits = words, 1, None, 0, length
    while bits:
        if bits & 1:
            if out is None:
                out, out_len = part, part_len
            else:
                n = len(words) - out_len - part_len + 1
                out = out[:n] * power(part_len) + part[out_len:out_len + n]
                out_len += part_len
        bits >>= 1
        if bits:
            n = len(words) - 2 * part_len + 1
            part = part[:n] * power(part_len) + part[part_len:part_len + n]
            part_len *= 2
    return mix(out + np.uint64(seed))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    part, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        part = np.minimum(part[:len(part) - step], part[step:])
        covered += step
    return part


def rows_of(counts_from: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and text number of every window of ``length`` words that lies in one text."""
    counts = np.maximum(np.diff(counts_from) - length + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.concatenate([[0], np.cumsum(counts)])
    return np.arange(before[-1]) - before[text] + counts_from[text], text
