"""Word hashes of whole Arrow text columns, computed with NumPy on their bytes.

A word is a maximal run of word bytes.  In UTF-8 every byte of a non-ASCII
character is 0x80 or above, so a rule that treats all non-ASCII characters
alike can be applied to bytes.  Words are lower-cased (A-Z only) and reduced
to 64-bit hashes; two different words share a hash with odds of about
1 in 10^19.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Text bytes handled at once, which bounds the memory of a task.
SLICE_BYTES = 1 << 20

_C_LIBRARY = ctypes.CDLL(None)
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """Table of 256 flags, true inside the inclusive byte ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Everything but blank, tab, line feed, vertical tab, form feed and carriage return.
NOT_BLANK = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])


class Words(NamedTuple):
    """Hashes of all words in text order, and where each row's words begin
    (``bounds[i]:bounds[i + 1]`` are the words of row ``i``)."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def release_memory() -> None:
    """Give freed memory back to the system: workers live on between tasks, and
    Arrow and the C library would keep it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_C_LIBRARY, "malloc_trim"):
        _C_LIBRARY.malloc_trim(0)


def text_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text; a
    longer text is a run of its own.  Memory is released after each batch."""
    sizes = np.diff(_bytes_and_offsets(batch.column(column))[1])
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def _bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if offsets is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


class Places(NamedTuple):
    """Where the words of several texts stand: the texts' bytes, lower-cased,
    each word's first byte and length, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def find_words(texts: pa.Array, word_bytes: np.ndarray) -> Places:
    """Find every word of every text; null texts have no words."""
    data, offsets = _bytes_and_offsets(texts)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first)
    return Places(_FOLD[data], starts, np.flatnonzero(last) + 1 - starts, np.searchsorted(starts, offsets))


def hash_places(places: Places) -> np.ndarray:
    """The hash of each word."""
    data, starts, lengths, _ = places
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:len(data)] = data
    eight = np.ndarray(shape=(len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    todo, done = np.arange(len(starts)), 0
    while len(todo):
        left = np.minimum(lengths[todo] - done, 8).astype(np.uint64)
        chunk = eight[starts[todo] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))
        hashes[todo] = mix(hashes[todo] ^ chunk) + np.uint64(done + 1)
        done += 8
        todo = todo[lengths[todo] > done]
    return hashes


def hash_words(texts: pa.Array, word_bytes: np.ndarray) -> Words:
    """Hash every word of every text; null texts have no words."""
    places = find_words(texts, word_bytes)
    return Words(hash_places(places), places.bounds)


def hash_runs(words: Words, length: int) -> Words:
    """Hash every run of ``length`` consecutive words of a row; a row with
    fewer words, but not none, has its whole sequence as its only run."""
    hashes, bounds = words
    counts = np.diff(bounds)
    short = (counts > 0) & (counts < length)
    runs = np.where(short, 1, np.maximum(counts - length + 1, 0))
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    size = np.repeat(np.where(short, counts, length), runs)
    out = size.astype(np.uint64)
    for step in range(length):
        # only a whole short sequence ends before the run does
        more = size > step
        word = hashes[np.minimum(at + step, len(hashes) - 1)] if len(hashes) else hashes
        out = np.where(more, mix(out * np.uint64(0x9E3779B97F4A7C15) ^ word), out)
    return Words(out, run_bounds)
