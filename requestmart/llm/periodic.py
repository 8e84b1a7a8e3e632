"""Find stretches of a text in which the same words come round again and again.

Such a run has a period: words that many places apart are identical. Suffixes
of a text that begin alike form classes, and the longer the common beginning,
the smaller the class. Classes are united from the longest common beginning
down, each with its positions in order. Two positions that become neighbours in
a class, no farther apart than the common beginning is long, start a run, and
every run is found that way at its first word.

Only positions whose first words occur twice in their text take part, which
leaves out nearly all of ordinary prose. Texts are worked on whole, one by one.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from requestmart.llm import words as W

MIN_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, text: string>"


def suffix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... words from each position on, its place in their sorted order; equal ones share a place.

    ``words`` are numbers of which the last one occurs once. The list ends when no two places are shared.
    """
    order = np.argsort(words, kind="stable")
    head = np.concatenate(([True], words[order][1:] != words[order][:-1]))
    place = np.empty(len(words), np.int64)
    place[order] = np.maximum.accumulate(np.where(head, np.arange(len(words)), 0))
    levels, step = [place], 1
    shared = np.flatnonzero(np.bincount(place, minlength=len(words))[place] > 1)
    while len(shared):
        # Equal beginnings are told apart by what follows them.
        key = place[shared] * len(words) + place[shared + step]
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        old, at = place[shared], np.arange(len(shared))
        first_of = lambda values: np.maximum.accumulate(np.where(np.concatenate(([True], values[1:] != values[:-1])), at, 0))
        place = place.copy()
        place[shared] = old + first_of(key) - first_of(old)
        levels.append(place)
        own = np.diff(np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1], [True]))))
        shared = shared[np.repeat(own > 1, own)]
        step *= 2
    return levels


def common_beginnings(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common, pair by pair."""
    length = np.zeros(len(a), np.int64)
    for power in reversed(range(len(levels))):
        length += (levels[power][a + length] == levels[power][b + length]).astype(np.int64) << power
    return length


def neighbours(pairs: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite the classes of ``(length, a, b)`` in the given order; yields positions that become neighbours, with the length."""
    parent: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    for length, a, b in pairs:
        a, b = find(a), find(b)
        large, small = members.get(a) or [a], members.get(b) or [b]
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        parent[b] = a
        last = len(small) - 1
        for i, x in enumerate(small):
            at = bisect_left(large, x)
            if at and (not i or small[i - 1] < large[at - 1]):
                yield length, large[at - 1], x
            if at < len(large) and (i == last or small[i + 1] > large[at]):
                yield length, x, large[at]
        for x in small:
            insort(large, x)
        members[a] = large
        members.pop(b, None)


def find_runs(words: np.ndarray, first: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """The runs of some texts, in order: rows of first word, length and period.

    ``words`` holds one number for each word of all texts, ``first[i]:first[i + 1]``
    those of text i. First words are counted over all texts.
    """
    none = np.zeros((0, 3), np.int64)
    # In a run of n words with period p, n - p of them come again; that is half of ``min_words`` at least.
    least = (min_words + 1) // 2
    begins = W.windows(words, least)
    inside = np.flatnonzero(W.fitting(first, least)) if len(first) > 1 else none[:, 0]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    if not len(inside):
        return none
    _, back, times = np.unique(W.combine(begins[inside], owner[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    texts = np.unique(owner[inside[times[back] > 1]])
    if not len(texts):
        return none

    # These texts one after another, each with an end of its own, which equals nothing.
    own = np.isin(owner, texts)
    names, number = np.unique(words[own], return_inverse=True)
    size = np.diff(first)[texts]
    ends = np.cumsum(size + 1) - 1
    line = np.empty(int(ends[-1]) + 1, np.int64)
    line[ends] = len(names) + np.arange(len(texts))
    kept = np.ones(len(line), bool)
    kept[ends] = False
    line[kept] = number
    shift = np.repeat(first[texts] - (ends - size), size + 1)

    levels = suffix_ranks(line)
    order = np.empty(len(line), np.int64)
    order[levels[-1]] = np.arange(len(line))
    alike = common_beginnings(levels, order[:-1], order[1:])
    # Suffixes with ``least`` words in common lie together; a run needs two that are near each other.
    group = np.concatenate(([0], np.cumsum(alike < least)))
    longest = np.zeros(group[-1] + 1, np.int64)
    np.maximum.at(longest, group[1:], np.where(alike < least, 0, alike))
    by_place = np.lexsort((order, group))
    near = np.diff(order[by_place]) <= longest[group[by_place][1:]]
    near &= np.diff(group[by_place]) == 0
    hopeful = np.zeros(len(longest), bool)
    hopeful[group[by_place][1:][near]] = True
    edges = np.flatnonzero((alike >= least) & hopeful[group[1:]])
    edges = edges[np.argsort(-alike[edges], kind="stable")]
    pairs = zip(alike[edges].tolist(), order[edges].tolist(), order[edges + 1].tolist())
    seeds = np.array([s for s in neighbours(pairs) if s[2] - s[1] <= s[0]], np.int64).reshape(-1, 3)

    length, start, again = seeds.T
    # Other seeds of the same run begin behind its first word.
    opens = (start == 0) | (line[start - 1] != line[again - 1])
    runs = np.stack([start + shift[start], again - start + length, again - start], axis=1)[opens]
    runs = runs[runs[:, 1] >= min_words]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: pa.Array, first: np.ndarray, runs: np.ndarray) -> list[str | None]:
    """The texts without the words that repeat a run's first period; other texts stay as they are."""
    gone = np.zeros(int(first[-1]) + 1, np.int64)
    np.add.at(gone, runs[:, 0] + runs[:, 2], 1)
    np.subtract.at(gone, runs[:, 0] + runs[:, 1], 1)
    stay = np.cumsum(gone) == 0
    out = texts.to_pylist()
    for i in np.unique(np.searchsorted(first, runs[:, 0], side="right") - 1).tolist():
        out[i] = b" ".join(compress(out[i].encode().split(), stay[first[i]:first[i + 1]])).decode()
    return out


def collapse_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """Find the periodic runs of a text and shorten each to its first period.

    A run is a stretch of words with the smallest period p (words p places apart
    are identical) of at least ``min_words`` words and two periods, which can't
    be longer on either side. The result has ``n_words``; ``runs``, an array of
    ``start`` (word number from 0), ``length`` and ``period`` in this order; and
    ``text`` without the words of a run behind its first period, the others joined
    by single spaces. A text without runs is returned unchanged with an empty
    array, a null text as null with 0 words. Where runs overlap, a word goes if it
    would go for one of them.
    """

    def collapse(texts: pa.Array) -> pa.Array:
        done = []
        for part in W.slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
            words = W.read_words(part["text"])
            runs = find_runs(words.hashes(), words.first, min_words)
            of = np.searchsorted(runs[:, 0], words.first)
            own = runs - np.stack([np.repeat(words.first[:-1], np.diff(of)), *np.zeros((2, len(runs)), np.int64)], axis=1)
            listed = pa.ListArray.from_arrays(pa.array(of, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, own.T.copy())), fields=list(RUN)))
            done.append(pa.StructArray.from_arrays([pa.array(words.counts(), pa.int64()), listed, pa.array(_collapse(part["text"], words.first, runs), pa.string())],
                                                   names=["n_words", "runs", "text"]))
        return pa.concat_arrays(done) if done else pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("text", pa.string())]))

    collapse.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(collapse, RESULT)(text)
