"""Remove passages that already stand in an earlier document.

A passage is a window of ``min_words`` consecutive words. Repeated windows are
found by doubling their length: short windows are counted over the whole
corpus, and only where a short one repeats is one of twice the length counted,
until the full length is reached or no candidate is left. Lengths below the
full one need not be counted at every position. All places of a passage choose
the same short window inside it, the one with the smallest hash, so counting
the chosen ones loses no repeat and moves a few percent of the positions.

Every level reads the texts and looks up the levels before it; texts are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from requestmart.llm import hashtables as H
from requestmart.llm import words as W

MIN_WORDS = 50
# The shortest windows that are counted. Shorter ones repeat by chance.
SHORTEST = 13
# Rows without an id come after all others.
LAST = np.iinfo(np.int64).max


def doubling_lengths(min_words: int, shortest: int = SHORTEST) -> list[int]:
    """Window lengths up to ``min_words``, each at most twice the one before."""
    lengths = [min_words]
    while lengths[0] > shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def smallest_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """For each position, the smallest of ``count`` values from there on; ends that don't fit are cut."""
    have, done = values, 1
    while done < count:
        step = min(done, count - done)
        if len(have) <= step:
            return have[:0]
        have = np.minimum(have[:-step], have[step:])
        done += step
    return have


class Windows:
    """The full-length windows of some texts that may still repeat."""

    def __init__(self, words: W.Words, min_words: int):
        self.hashes, self.min_words = words.hashes(), min_words
        self.at = np.flatnonzero(W.fitting(words.first, min_words))

    def keys(self, length: int) -> np.ndarray:
        """For each window left, the hash of the ``length`` words chosen inside it."""
        chosen = smallest_of_next(W.windows(self.hashes, length), self.min_words - length + 1)
        # The smallest of many hashes are small; mixing spreads them over all ranges of a table.
        return W.mix(chosen[self.at]) if len(self.at) else chosen[:0]

    def narrow(self, levels: list[tuple[int, H.HashTable]]) -> None:
        """Leave out windows in which some shorter one stands alone."""
        for length, table in levels:
            if not len(self.at):
                return
            keys, back = np.unique(self.keys(length), return_inverse=True)
            self.at = self.at[table.find(keys)[0][back]]


def _ids(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.asarray(batch[column].cast(pa.int64()).fill_null(LAST))


def _count(docs: DataFrame, id_column: str, text_column: str, min_words: int, length: int,
           levels: list[tuple[int, H.HashTable]], folder: str, ranges: int) -> H.HashTable:
    """The windows of one length that repeat; for the full length, with the smallest document id."""
    full = length == min_words

    def pairs(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in W.slices(batch, text_column):
                words = W.read_words(part[text_column])
                left = Windows(words, min_words)
                left.narrow(levels)
                keys = left.keys(length)
                if full:
                    # The largest id is kept as the smallest complement, so that one minimum finds both.
                    ids = _ids(part, id_column)[words.owner()[left.at]]
                    yield keys, np.stack([ids, ~ids], axis=1)
                elif len(keys):
                    # Neighbouring windows often choose the same short one.
                    alone = np.concatenate(([True], (keys[1:] != keys[:-1]) | (np.diff(left.at) != 1)))
                    yield keys[alone], np.ones((int(alone.sum()), 1), np.int64)

    how = np.minimum if full else np.add
    rows = docs.select(id_column, text_column).mapInArrow(lambda b: H.packed(pairs(b), ranges, how), H.PACKED)
    keep = (lambda n: n[:, 0] < ~n[:, 1]) if full else (lambda n: n[:, 0] > 1)
    return H.build(rows, folder, ranges, 2 if full else 1, how, keep)


def _cut(part: pa.RecordBatch, text_column: str, words: W.Words, gone: np.ndarray) -> pa.Array:
    """The texts without the words that are gone; what stands between kept words stays."""
    texts = part[text_column].to_pylist()
    touched = np.unique(words.owner()[gone])
    for i in touched.tolist():
        low, high = words.first[i], words.first[i + 1]
        raw, left = texts[i].encode(), gone[low:high]
        begin = int(words.starts[low]) - (len(raw) - len(raw.lstrip(W.WHITESPACE)))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], left, [True])).astype(np.int8)))
        runs = zip(edges[::2], edges[1::2])
        texts[i] = b" ".join(raw[words.starts[low + a] - begin:words.ends[low + b - 1] - begin] for a, b in runs).decode()
    return pa.array(texts, pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_words: int = MIN_WORDS, shortest: int = SHORTEST) -> DataFrame:
    """Remove every word covered by a passage that also starts in a document with a smaller id.

    Returns the input's columns, the text without the removed words, and behind
    them ``n_words`` and ``n_removed`` (columns of these names in the input are
    replaced). Runs of kept words keep their spacing and are joined by a space;
    untouched texts stay as they are, null texts null. Passages are judged on
    the input. Ids are whole numbers; rows with equal ids don't remove from
    each other, and rows without one come last. Texts of fewer than
    ``min_words`` words lose nothing.

    The tables of repeated windows stay in the shared checkpoint folder, since
    the result reads them when it runs. Windows are told apart by 64-bit hashes.
    """
    docs = docs.drop(*({"n_words", "n_removed"} & set(docs.columns)))
    root = H.mounted_folder(docs.sparkSession, "repeats")
    size = H.text_bytes(docs, text_column)
    levels: list[tuple[int, H.HashTable]] = []
    for length in doubling_lengths(min_words, shortest):
        # Words take six bytes or so. Of shorter windows, two in each full one's reach are chosen.
        pairs = size / 6 * (1 if length == min_words else 2 / (min_words - length + 2))
        table = _count(docs, id_column, text_column, min_words, length, levels, f"{root}/{length}", H.ranges_for(pairs))
        levels.append((length, table))
        if not table.entries:
            break
    last = levels[-1][1]

    def clean(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, text_column):
                words = W.read_words(part[text_column])
                gone = np.zeros(len(words.starts) + 1, np.int64)
                if last.entries:
                    left = Windows(words, min_words)
                    left.narrow(levels[:-1])
                    found, ids = last.find(left.keys(min_words))
                    at = left.at[found & (ids[:, 0] < _ids(part, id_column)[words.owner()[left.at]])]
                    np.add.at(gone, at, 1)
                    np.subtract.at(gone, at + min_words, 1)
                gone = np.cumsum(gone)[:-1] > 0
                lost = np.concatenate(([0], np.cumsum(gone)))[words.first]
                columns = [_cut(part, text_column, words, gone) if n == text_column else part[n] for n in part.schema.names]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(words.counts(), pa.int64()), pa.array(np.diff(lost), pa.int64())],
                    names=[*part.schema.names, "n_words", "n_removed"])

    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return docs.mapInArrow(clean, schema)
