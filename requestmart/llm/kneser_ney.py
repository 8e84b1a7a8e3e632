"""An interpolated modified Kneser-Ney language model over a whole corpus.

Spark counts the words and numbers them, frequent ones first, then the n-grams
of the highest order; each lower order counts in how many different ways its
n-grams are continued to the left. n-grams move as sorted, compressed word
numbers. Every order's counts, and what the discounts of a context add up to,
are stored as sorted arrays of hashes in the shared folder (``hashtables``).
Workers memory-map them to score texts, so the model may outgrow any machine.

Tokens are a text's words with A-Z folded, then one end mark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart.llm import hashtables as H
from requestmart.llm import words as W
from requestmart.session import brief_shuffles

ORDER = 3
START, END = np.uint64(1), np.uint64(2)
# Words are numbered from here on; the marks keep their own numbers, and 0 is an unknown word.
FIRST_WORD = 3
# The model tells words apart by the upper 40 bits of their hashes.
SHORTEN = np.uint64(24)
# n-grams that a task gathers before it merges them.
HOLD = 1_500_000
# What a context that was seen once adds up to, as ``_kinds`` has it.
SEEN_ONCE = (1, 1, 0, 0)
# Texts are handled in slices of about this many bytes: each slice looks into most ranges of a table.
SLICE_BYTES = 4 << 20
BASE_SMOOTHING = 0.1
SCORES = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]


def tokens_of(words: W.Words, order: int, shorten: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """All texts' tokens, each text led by ``order - 1`` start marks; and where the real tokens are."""
    counts = words.counts()
    begin = np.concatenate(([0], np.cumsum(counts + order)))
    tokens = np.full(begin[-1], START)
    at = np.arange(len(words.starts)) + words.owner() * order + order - 1
    tokens[at] = words.hashes()
    tokens[begin[1:] - 1] = END
    real = np.ones(len(tokens), dtype=bool)
    for i in range(order - 1):
        real[begin[:-1] + i] = False
    return _shortened(tokens) if shorten else tokens, np.flatnonzero(real)


def _shortened(tokens: np.ndarray) -> np.ndarray:
    return np.where(tokens > END, tokens >> SHORTEN, tokens)


def contexts(tokens: np.ndarray, at: np.ndarray, order: int) -> np.ndarray:
    """The hash of the ``order - 1`` tokens before each place."""
    out = tokens[at - order + 1]
    for i in range(order - 2, 0, -1):
        out = W.combine(out, tokens[at - i])
    return out


def _merge_grams(counts: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort n-grams (a row of word numbers each) by their words and add up the counts of equal ones."""
    if not len(grams):
        return counts, grams
    largest, columns = int(grams.max()), grams.T
    if largest.bit_length() * len(columns) > 64 and largest < 8 * len(grams):
        # Ranks among the words that occur here sort alike and fit one key more often.
        there = np.zeros(largest + 1, dtype=bool)
        there[grams] = True
        rank = np.cumsum(there, dtype=np.int32)
        largest, columns = int(rank[-1]), rank[columns]
    bits = max(largest.bit_length(), 1)
    fit, columns = 64 // bits, columns.astype(np.uint64)
    keys = []
    for i in range(0, len(columns), fit):
        key = columns[i]
        for column in columns[i + 1:i + fit]:
            key = key << np.uint64(bits) | column
        keys.append(key)
    order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
    new = np.zeros(len(grams), dtype=bool)
    new[0] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    head = np.flatnonzero(new)
    return np.add.reduceat(counts[order], head, axis=0), grams[order[head]]


def _hashes(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each n-gram's context and that of the whole."""
    columns = grams.T.astype(np.uint64)
    before = columns[0]
    if len(columns) == 1:
        return before, W.mix(before)
    for column in columns[1:-1]:
        before = W.combine(before, column)
    return before, W.combine(before, columns[-1])


def _ranges(before: np.ndarray, whole: np.ndarray, order: int, ranges: int) -> np.ndarray:
    """Where n-grams are counted and stored: next to those of the same context, unless that is one word.

    A frequent word has too many n-grams for one range; two words before a third have far fewer.
    """
    return H.range_of(before if order > 2 else whole, ranges)


def _differences(grams: np.ndarray) -> np.ndarray:
    """Sorted n-grams as what each word number adds to the one above, where the words before are the same."""
    out, same = grams.copy(), np.ones(max(len(grams) - 1, 0), dtype=bool)
    for i in range(grams.shape[1]):
        out[1:, i] -= np.where(same, grams[:-1, i], 0)
        same &= grams[1:, i] == grams[:-1, i]
    return out


def _restored(differences: np.ndarray) -> np.ndarray:
    out, new = np.empty_like(differences), np.zeros(len(differences), dtype=bool)
    new[:1] = True
    for i in range(differences.shape[1]):
        head = np.flatnonzero(new)
        sums = np.cumsum(differences[:, i])
        out[:, i] = sums - np.repeat(sums[head] - differences[head, i], np.diff(head, append=len(sums)))
        new[1:] |= out[1:, i] != out[:-1, i]
    return out


def _pack_grams(counts: np.ndarray, grams: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Merged n-grams as one compressed row for each range; the column for runs stays empty."""
    where = _ranges(*_hashes(grams), grams.shape[1], ranges)
    order = np.argsort(where.astype(np.min_scalar_type(ranges)), kind="stable")
    own, begin = np.unique(where[order], return_index=True)
    parts = [order[low:high] for low, high in zip(begin, [*begin[1:], len(order)])]
    return pa.RecordBatch.from_arrays([
        pa.array(own, pa.int32()),
        pa.array([H.squeezed(_differences(grams[part]).T.ravel()) for part in parts], pa.binary()),
        pa.array([b""] * len(parts), pa.binary()),
        pa.array([H.squeezed(counts[part].T.ravel()) for part in parts], pa.binary()),
    ], names=["bucket", "keys", "runs", "numbers"])


def _unpack_grams(table: pa.Table, order: int, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The numbers (``width`` for each) and the n-grams of packed rows."""
    W.reuse_memory()
    grams = [_restored(H.unsqueezed(x).reshape(order, -1).T) for x in table["keys"]]
    return np.concatenate([H.unsqueezed(x).reshape(width, -1).T for x in table["numbers"]]), np.concatenate(grams)


def _unpack_words(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed rows of single words as hashes and numbers."""
    numbers, words = _unpack_grams(table, 1, width)
    return _hashes(words)[1], numbers


def _number_words(bucket: int, counts: np.ndarray, ranges: int) -> np.ndarray:
    """Numbers for a range's words that no other range gives; frequent words get small ones."""
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return rank * ranges + bucket + FIRST_WORD


def _numbered(vocabulary: H.HashTable, tokens: np.ndarray) -> np.ndarray:
    """The number of each shortened token; 0 for words that the vocabulary lacks."""
    numbers = vocabulary.find(tokens << SHORTEN, ignore=int(SHORTEN))[1][:, 1]
    for mark in (START, END):
        numbers[tokens == mark] = mark
    return numbers


@dataclass
class Level:
    """One order's counts by n-gram, sums by context, and its three discounts."""

    grams: H.HashTable | H.TightTable
    contexts: H.HashTable | H.TightTable | None
    discounts: np.ndarray
    total: int = 0
    kinds: tuple = (0, 0, 0)


def _discounts(seen: list[int]) -> np.ndarray:
    """Discounts of counts 1, 2, and 3 or more, from how many n-grams have counts 1 to 4."""
    n1, n2, n3, n4 = (max(x, 0) for x in seen)
    if not (n1 and n2 and n3):
        return np.array([0.0, 0.5, 0.5, 0.5])  # too little text to estimate them
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return np.array([0.0, *(min(max(d, 0.01), k - 0.01) for k, d in zip((1, 2, 3), raw))])


def _kinds(counts: np.ndarray, head: np.ndarray) -> np.ndarray:
    """By context: the sum of counts, and how many are 1, 2, and 3 or more."""
    each = np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1).astype(np.int64)
    return np.add.reduceat(each, head, axis=0)


class KneserNey:
    """A trained model; ``score`` gives each text's probability."""

    def __init__(self, order: int, words: H.HashTable, tokens: int, levels: dict[int, Level]):
        self.order, self.words, self.tokens, self.levels = order, words, tokens, levels

    def log10(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The log10 probability of each token, given those before it; ``at`` names all but the start marks."""
        return self._log10(*W.distinct(tokens), at)

    def _log10(self, words: np.ndarray, which: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The same for tokens given as different ones and which of them stands where."""
        words = _numbered(self.words, words).astype(np.uint64)
        tokens, low = words[which], self.levels[1]
        count = low.grams.find(W.mix(words))[1][:, 0]
        spare = float(low.discounts[1:] @ np.array(low.kinds)) / max(low.total, 1) if low.total else 1.0
        p = (count - low.discounts[np.minimum(count, 3)]) / max(low.total, 1) + spare / (low.grams.entries + 1)
        p = p[which[at]]
        known = np.zeros(len(tokens), dtype=bool)  # whether the next lower order has the n-gram that ends here
        for order in range(2, self.order + 1):
            level, before = self.levels[order], contexts(tokens, at, order)
            whole = W.combine(before, tokens[at])
            where = _ranges(before, whole, order, level.grams.ranges)
            if order > 2:
                seen, sums = level.contexts.find(before, where)
                once = ~seen & known[at - 1]
                seen, sums[once] = seen | once, SEEN_ONCE
            else:
                seen, sums = (found[which[at - 1]] for found in level.contexts.find(W.mix(words)))
            known[at], count = level.grams.find(whole, where)
            count = count[:, 0]
            total = np.maximum(sums[:, 0], 1)
            higher = (count - level.discounts[np.minimum(count, 3)] + (sums[:, 1:] @ level.discounts[1:]) * p) / total
            p = np.where(seen, higher, p)
        return np.log10(p)

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add to each row its text's token count, known tokens, and log10 probabilities.

        ``score`` is the model's, ``base_score`` that of smoothed word counts.
        A null or empty text is the end mark alone. Columns of the names added
        are replaced.
        """
        docs = docs.drop(*(set(SCORES) & set(docs.columns)))
        order, n, v = self.order, self.tokens, self.words.entries

        def add(batches) -> Iterator[pa.RecordBatch]:
            W.reuse_memory()
            for batch in batches:
                for part in W.slices(batch, text_column, SLICE_BYTES):
                    words = W.read_words(part[text_column], lower=True)
                    tokens, at = tokens_of(words, order)
                    different, which = W.distinct(tokens)
                    lengths = words.counts() + 1
                    begin = np.cumsum(lengths) - lengths
                    known, counts = self.words.find(different)
                    base = np.log10((counts[:, 0] + BASE_SMOOTHING) / (n + BASE_SMOOTHING * (v + 1)))
                    yield pa.RecordBatch.from_arrays([
                        *part.columns, pa.array(lengths, pa.int64()),
                        pa.array(np.add.reduceat(known.astype(np.int64)[which[at]], begin), pa.int64()),
                        pa.array(np.full(part.num_rows, n), pa.int64()),
                        pa.array(np.add.reduceat(base[which[at]], begin), pa.float64()),
                        pa.array(np.add.reduceat(self._log10(_shortened(different), which, at), begin), pa.float64()),
                    ], names=[*part.schema.names, *SCORES])

        kinds = [T.LongType()] * 3 + [T.DoubleType()] * 2
        return docs.mapInArrow(add, T.StructType([*docs.schema.fields, *map(T.StructField, SCORES, kinds)]))


def train(docs: DataFrame, text_column: str = "text", order: int = ORDER) -> KneserNey:
    """Count a model of n-grams up to ``order`` (2 or more) over all texts given.

    Null texts count as empty ones. Without any rows, every token has the same
    probability. The tables stay in the shared checkpoint folder.
    """
    root = H.mounted_folder(docs.sparkSession, "kneser-ney")
    docs = docs.select(text_column)
    pairs = H.text_bytes(docs, text_column) / 6
    ranges = H.ranges_for(pairs)

    def words(batches):
        W.reuse_memory()
        for batch in batches:
            for part in W.slices(batch, text_column):
                tokens, at = tokens_of(W.read_words(part[text_column], lower=True), 1)
                different, which = W.distinct(tokens[at])
                yield different, np.bincount(which, minlength=len(different))[:, None]

    few = H.ranges_for(pairs / 8)
    with brief_shuffles(docs.sparkSession):
        vocabulary = H.build(docs.mapInArrow(lambda b: H.packed(words(b), few, np.add), H.PACKED), f"{root}/words", few, 1, np.add,
                             extend=lambda bucket, counts: _number_words(bucket, counts[:, 0], few))

        def grams(batches):
            W.reuse_memory()
            for batch in batches:
                for part in W.slices(batch, text_column, SLICE_BYTES):
                    tokens, at = tokens_of(W.read_words(part[text_column], lower=True), order)
                    different, which = W.distinct(tokens)
                    tokens = _numbered(vocabulary, _shortened(different))[which]
                    yield np.ones(len(at), np.int64), np.stack([tokens[at - i] for i in range(order - 1, -1, -1)], axis=1)

        rows = docs.mapInArrow(
            lambda b: (_pack_grams(*_merge_grams(*part), ranges) for part in H.gathered(grams(b), HOLD)), H.PACKED)
        levels: dict[int, Level] = {}
        for k in range(order, 1, -1):
            levels[k], rows = _count_level(rows, k, f"{root}/{k}", ranges, few)
        lowest = H.build(rows, f"{root}/1", few, 1, np.add, unpack=_unpack_words)
    ones, twos, *_, more = lowest.seen
    levels[1] = Level(lowest, None, _discounts(lowest.seen[:4]), lowest.total, (ones, twos, more))
    return KneserNey(order, vocabulary, vocabulary.total, levels)


def _count_level(rows: DataFrame, k: int, folder: str, ranges: int, few: int) -> tuple[Level, DataFrame]:
    """Store one order's tables; returns them and the packed n-grams of the next lower order."""
    table, sums = H.TightTable(f"{folder}/grams", ranges, 1), H.TightTable(f"{folder}/contexts", ranges, 4)
    part = "kind string, seen array<long>, " + H.PACKED

    def count(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        numbers, grams = _unpack_grams(group, k)
        counts, grams = _merge_grams(numbers[:, 0], grams)
        before, whole = _hashes(grams)
        table.write_range(bucket, whole, counts[:, None])
        head = np.flatnonzero(np.concatenate(([True], (grams[1:, :-1] != grams[:-1, :-1]).any(axis=1))))
        kinds = _kinds(counts, head)
        seen = [len(grams), *(int((counts == i).sum()) for i in (1, 2, 3, 4))]
        out = {"lower": _pack_grams(*_merge_grams(np.ones(len(grams), np.int64), grams[:, 1:]), ranges if k > 2 else few)}
        if k > 2:
            # Most contexts were seen once. The next lower order has them too, except after a start mark.
            told = (kinds[:, 0] > 1) | (grams[head, -2] == START)
            sums.write_range(bucket, before[head][told], kinds[told])
        else:
            out["context"] = _pack_grams(kinds, grams[head, :1], few)
        return pa.Table.from_batches([
            pa.RecordBatch.from_arrays(
                [pa.array([kind] * batch.num_rows),
                 pa.array([seen if kind == "lower" and not i else None for i in range(batch.num_rows)], pa.list_(pa.int64())),
                 *batch.columns], names=["kind", "seen", *batch.schema.names])
            for kind, batch in out.items()])

    spark, packed = rows.sparkSession, ["bucket", "keys", "runs", "numbers"]
    rows.groupBy("bucket").applyInArrow(count, part).write.parquet(f"file://{folder}/parts")
    parts = spark.read.parquet(f"file://{folder}/parts")
    table.entries, *seen = parts.agg(*(F.coalesce(F.sum(F.get("seen", F.lit(i))), F.lit(0)) for i in range(5))).first()
    if k == 2:
        sums = H.build(parts.where("kind = 'context'").select(*packed), f"{folder}/contexts", few, 4, np.add, unpack=_unpack_words)
    return Level(table, sums, _discounts(seen)), parts.where("kind = 'lower'").select(*packed)
