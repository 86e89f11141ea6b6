"""Bounded slices of Arrow batches, and word and shingle hashes of their texts.

A task sees its documents as Arrow record batches.  ``slices`` cuts them by text
size, so that the arrays derived from one slice stay small however long the
documents are; a single document larger than the limit forms a slice of its own.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with
A-Z lower-cased; everything else separates them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIX_1, MIX_2, MIX_3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))

_random = np.random.RandomState(20240101)
# Value of each byte in a word's hash: 0 for separators, equal for both cases of A-Z.
BYTE_VALUES = _random.randint(1, 2**62, 256, dtype=np.int64).astype(np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
BYTE_VALUES[[i for i in range(128) if not chr(i).isalnum()]] = 0
PLACE_VALUES = _random.randint(1, 2**62, 1024, dtype=np.int64).astype(np.uint64) | np.uint64(1)

# Bytes hashed at a time, which bounds the temporary arrays for very long texts.
STEP = 1 << 20


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each slice fill ``max_bytes`` at most, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits of the input."""
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    values = (values ^ (values >> np.uint64(27))) * MIX_3
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _hash_words(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = BYTE_VALUES[data]
    inside = values != 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[text_starts] = inside[text_starts]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return starts, starts, starts.astype(np.uint64)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = text_starts[text_starts > 0] - 1
    closes[before] = inside[before]
    word_start = np.zeros(len(data), np.int32)
    word_start[starts] = starts
    place = np.arange(len(data), dtype=np.int32) - np.maximum.accumulate(word_start)
    values *= PLACE_VALUES[place & 1023]
    return starts, np.flatnonzero(closes) + 1, mix(np.add.reduceat(values, starts))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word's text index, first byte, end byte and 64-bit hash, in order."""
    parts, begin, size = [], 0, len(data)
    while begin < size:
        end = min(begin + STEP, size)
        while end < size and BYTE_VALUES[data[end - 1]]:  # never cut a word
            gaps = np.flatnonzero(BYTE_VALUES[data[end:end + 4096]] == 0)
            end = end + int(gaps[0]) + 1 if len(gaps) else min(end + 4096, size)
        inner = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        starts, ends, hashes = _hash_words(data[begin:end], inner)
        parts.append((starts + begin, ends + begin, hashes))
        begin = end
    if not parts:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(np.uint64)
    starts, ends, hashes = (np.concatenate(x) for x in zip(*parts))
    return np.searchsorted(offsets, starts, "right") - 1, starts, ends, hashes


def shingles(owner: np.ndarray, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``width`` words; a shorter text is one run of all its words."""
    if not len(hashes):
        return owner, hashes
    firsts = np.flatnonzero(np.diff(owner, prepend=-1))
    counts = np.diff(firsts, append=len(owner))
    place = np.arange(len(owner)) - np.repeat(firsts, counts)
    left = np.repeat(counts, counts) - place
    total = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        total = total * MIX_1
        n = max(0, len(hashes) - i)
        total[:n] += np.where(left[:n] > i, hashes[i:i + n], np.uint64(0))
    keep = (left >= width) | (place == 0)
    return owner[keep], mix(total[keep])


def weighted_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text index, 48-bit hash and occurrences, sorted by index and hash.

    Takes 65,536 texts at most, so that index and hash fit one sortable number.
    """
    data, offsets = text_bytes(texts)
    owner, _, _, hashes = words(data, offsets)
    owner, hashes = shingles(owner, hashes, width)
    keys = np.sort(owner.astype(np.uint64) << np.uint64(48) | hashes >> np.uint64(16))
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(at, append=len(keys))
    keys = keys[at]
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(2**48 - 1), counts
