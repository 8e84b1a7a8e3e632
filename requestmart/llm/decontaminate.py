"""Find benchmark passages in documents, also with some words replaced.

Two masks pick six of eight neighbouring words each. Documents and benchmark
items that agree in the picked words are laid side by side there and compared
word by word. The masks are such that any 13 words of which two were replaced
still agree in one of them.

Words are runs of letters and digits with A-Z folded, so punctuation and case
don't hide a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart.llm import words as W
from requestmart.llm.hashtables import text_bytes

MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
SPAN = 8
# Words that must lie side by side, and how many of them may differ.
WINDOW, REPLACED = 13, 2
# Benchmark text that is held by every worker at once; a larger benchmark takes several passes.
PORTION_BYTES = 4 << 20


def seeds(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """For each position, the hash of the words that a mask picks from there on."""
    count = max(len(hashes) - SPAN + 1, 0)
    out = np.full(count, len(mask), np.uint64)
    for i in mask:
        out = W.combine(out, hashes[i:i + count])
    return out


class Passages:
    """Some benchmark items, to be found by the hashes of masked words."""

    def __init__(self, items: list[int], texts: list[str]):
        words = W.read_words(pa.array(texts, pa.string()), lower=True, plain=True)
        self.items, self.first, self.hashes, self.owner = np.array(items, np.int64), words.first, words.hashes(), words.owner()
        inside = W.fitting(words.first, SPAN)
        self.seeds = []
        for mask in MASKS:
            at = np.flatnonzero(inside)
            keys = seeds(self.hashes, mask)[at] if len(at) else self.hashes[:0]
            order = np.argsort(keys)
            self.seeds.append((keys[order], at[order]))
        # Most positions of a document match nothing; a small table of bits says so quickly.
        self.bits = np.zeros(1 << 22, bool)
        for keys, _ in self.seeds:
            self.bits[keys & np.uint64(len(self.bits) - 1)] = True

    def meetings(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places where the texts and an item agree in a mask's words: positions in both."""
        for mask, (keys, places) in zip(MASKS, self.seeds):
            own = seeds(hashes, mask)
            at = np.flatnonzero(self.bits[own & np.uint64(len(self.bits) - 1)])
            low, high = np.searchsorted(keys, own[at], "left"), np.searchsorted(keys, own[at], "right")
            for i in range(0, len(at), 100_000):
                count = (high - low)[i:i + 100_000]
                step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
                yield np.repeat(at[i:i + 100_000], count), places[np.repeat(low[i:i + 100_000], count) + step]

    def find(self, words: W.Words) -> set[tuple[int, int]]:
        """Pairs of a text's number and an item it holds a passage of."""
        hashes, owner, found, seen = words.hashes(), words.owner(), set(), set()
        for here, there in self.meetings(hashes):
            # One comparison for each text and way of laying an item beside it.
            texts, shift = owner[here], here - there
            for text, item, by in np.unique(np.stack([texts, self.owner[there], shift], axis=1), axis=0).tolist():
                if (text, item, by) in seen or (text, item) in found:
                    continue
                seen.add((text, item, by))
                low = max(words.first[text], self.first[item] + by)
                high = min(words.first[text + 1], self.first[item + 1] + by)
                window = min(WINDOW, int(self.first[item + 1] - self.first[item]))
                differ = REPLACED if window == WINDOW else 0
                same = np.concatenate(([0], np.cumsum(hashes[low:high] == self.hashes[low - by:high - by])))
                if high - low >= window and (same[window:] - same[:-window]).max() >= window - differ:
                    found.add((text, item))
        return found


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text", into: str = "benchmark_items") -> DataFrame:
    """Add to each document the ids of the benchmark items it holds a passage of, as a sorted array.

    A passage is 13 words of an item in their order, at most two of them
    replaced; an item of 8 to 12 words must be there as a whole, and shorter
    ones match nothing, since such phrases also stand in ordinary text. Null
    texts and items without text or id match nothing. Item ids are whole
    numbers. An input column named ``into`` is replaced.
    """
    docs = docs.drop(into)
    items = benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(item_text_column).alias("text")).dropna()
    portions = text_bytes(items) // PORTION_BYTES + 1
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.LongType()))])
    for i in range(portions):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(portions)) == i).collect()
        held = docs.sparkSession.sparkContext.broadcast(([r["item"] for r in rows], [r["text"] for r in rows]))

        def search(batches, held=held) -> Iterator[pa.RecordBatch]:
            passages = Passages(*held.value)
            for batch in batches:
                for part in W.slices(batch, text_column):
                    found: list[set[int]] = [set() for _ in range(part.num_rows)]
                    if into in part.schema.names:
                        found = [set(x) for x in part[into].to_pylist()]
                    for text, item in passages.find(W.read_words(part[text_column], lower=True, plain=True)):
                        found[text].add(int(passages.items[item]))
                    kept = [n for n in part.schema.names if n != into]
                    yield pa.RecordBatch.from_arrays(
                        [*(part[n] for n in kept), pa.array([sorted(x) for x in found], pa.list_(pa.int64()))], names=[*kept, into])

        docs = docs.mapInArrow(search, schema)
    return docs
