"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return in the UTF-8 text. Operators that work on word
sequences ask for one 64-bit hash per word and combine neighbouring hashes;
the texts themselves are never split into Python strings.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
# Texts are handled in slices of about this many bytes, which bounds the arrays.
SLICE_BYTES = 1 << 20
# Longer words are rare and hashed one by one.
LONG_WORD_BYTES = 256

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(WHITESPACE)] = True
# Letters and digits of ASCII and all bytes of other characters; the rest separates plain words.
_NOT_PLAIN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# The lowest n bytes of a little-endian 64-bit word.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xC2B2AE3D27D4EB4F)


class Words:
    """The words of some texts: byte ranges, and where each text's words begin."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray):
        self.data = data        # the texts' bytes, with eight spare ones behind
        self.starts = starts    # first byte of each word
        self.ends = ends        # byte behind each word
        self.first = first      # first[i]:first[i + 1] are the words of text i

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.ends)


def mix(value: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    value = (value ^ (value >> np.uint64(32))) * _ODD_1
    value = (value ^ (value >> np.uint64(29))) * _ODD_2
    return value ^ (value >> np.uint64(32))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for two neighbouring sequences; the order counts."""
    return mix(left * _ODD_2 + mix(right + _ODD_1))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ``data`` has eight spare bytes behind the last range."""
    eight = np.ndarray(shape=(max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))
    length = ends - starts
    out = mix(length.astype(np.uint64) + _ODD_2)
    long = length > LONG_WORD_BYTES
    todo, at = np.flatnonzero(~long), 0
    while len(todo):
        begin = starts[todo] + at
        part = eight[begin] & _KEEP[np.minimum(ends[todo] - begin, 8)]
        out[todo] = mix(out[todo] * _ODD_1 + part)
        at += 8
        todo = todo[length[todo] > at]
    for i in np.flatnonzero(long):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, dtype="<u8")[0]
    return out


def read_words(texts: pa.Array, lower: bool = False, plain: bool = False) -> Words:
    """Find the words of an array of strings; a null text has none.

    ``lower`` folds A-Z only. ``plain`` ends words at ASCII punctuation too.
    """
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(high - low + 8, dtype=np.uint8)
    if high > low:
        data[:-8] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    if lower:
        data = _LOWER[data]
    offsets = offsets - low
    inside = ~(_NOT_PLAIN if plain else _IS_SPACE)[data[:-8]]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    # A text's first and last byte bound a word even where texts touch.
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    ends = np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def return_memory() -> None:
    """Make this process give large freed arrays back to the system at once.

    Spark keeps Python workers for later tasks, so what they hold on to adds up on a machine.
    """
    if sys.platform == "linux" and not getattr(sys, "_returns_memory", False):
        ctypes.CDLL(None).mallopt(-3, 1 << 20)  # M_MMAP_THRESHOLD
        pa.set_memory_pool(pa.system_memory_pool())
        sys._returns_memory = True


def reuse_memory() -> None:
    """Let this process take arrays of up to 32 MB from freed memory, of which it keeps about 64 MB.

    For tasks that make many such arrays: fresh memory costs them a fifth of their time.
    """
    return_memory()
    if sys.platform == "linux" and not getattr(sys, "_reuses_memory", False):
        ctypes.CDLL(None).mallopt(-3, 32 << 20)  # M_MMAP_THRESHOLD
        ctypes.CDLL(None).mallopt(-1, 64 << 20)  # M_TRIM_THRESHOLD
        sys._reuses_memory = True


def slices(batch: pa.RecordBatch, column: str = "text", size_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size_bytes`` together."""
    return_memory()
    size = np.array(pc.binary_length(batch[column].cast(pa.large_string())).fill_null(0), dtype=np.int64)
    run = np.cumsum(size) // size_bytes
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
    for low, high in zip(edges, edges[1:]):
        yield batch.slice(low, high - low)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different hashes, and for each place which of them stands there."""
    coded = pa.array(hashes).dictionary_encode()
    return coded.dictionary.to_numpy(), coded.indices.to_numpy()


def windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position on, by doubling; ends that don't fit are cut."""
    have, done = hashes, 1
    while done < length:
        step = min(done, length - done)
        if len(have) <= step:
            return have[:0]
        have = combine(have[:-step], have[step:])
        done += step
    return have


def fitting(first: np.ndarray, length: int) -> np.ndarray:
    """Whether a window of ``length`` words from each word on stays inside its text."""
    total = int(first[-1])
    end = np.repeat(first[1:], np.diff(first))
    return np.arange(total) + length <= end
