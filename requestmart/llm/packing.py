"""Pack tokenized documents into training windows of fixed length.

Documents are tokenized and cut into full windows; what is left of each goes,
longest first, into the open window with the least room that still takes it. A
segment tree over the room left finds that window. Pieces are spread over
groups of a bounded number of tokens, each packed by one task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart.llm import hashtables as H
from requestmart.llm import words as W
from requestmart.session import new_run_folder

CAPACITY = 2048
# Text bytes whose pieces are packed together.
GROUP_BYTES = 16 << 20
# Words whose token ids a task remembers.
REMEMBERED = 1_000_000
# New words that are encoded as one text, with this sign between them.
TOGETHER = 256
BETWEEN = "|"


class WordTokens:
    """Token ids of texts, for tokenizers that never join words across white space.

    Every distinct word is encoded once and its ids are looked up afterwards.
    Most rare words are known ones with a comma or a quotation mark, so words
    are also cut where ASCII letters or digits meet other ASCII signs, which
    the tokenizer must keep apart too. Apostrophes and the signs of special
    tokens stay with their words.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        # A task has one core; the other ones run tasks of their own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._encode = lambda texts: [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        # A sign between words tells their ids apart, so that many words take one call.
        self._mark = self._encode([BETWEEN])[0]
        self._kind = np.zeros(256, np.uint8)
        for i in range(33, 127):
            self._kind[i] = 1 if chr(i).isalnum() else 2
        special = (t.content for t in tokenizer.get_added_tokens_decoder().values())
        self._kind[[ord(c) for c in {"'", *"".join(special)} if c.isascii() and not c.isalnum()]] = 0
        self._forget()

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        if len(self._mark) != 1 or any(BETWEEN in w for w in words):
            ids = self._encode(words)
            return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))
        between = f" {BETWEEN} "
        lines = [between.join([*words[i:i + TOGETHER], ""]) for i in range(0, len(words), TOGETHER)]
        ids = np.concatenate(self._encode(lines))
        mark = ids == self._mark[0]
        return ids[~mark], np.diff(np.flatnonzero(mark), prepend=-1) - 1

    def _parts(self, words: W.Words) -> W.Words:
        """The same words, cut where letters or digits meet other signs."""
        kind = self._kind[words.data[:-8]]
        cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        starts, ends = np.zeros(len(words.data), bool), np.zeros(len(words.data), bool)
        starts[words.starts] = starts[cuts] = ends[words.ends] = ends[cuts] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        return W.Words(words.data, starts, ends, np.searchsorted(starts, np.append(words.starts, len(words.data))[words.first]))

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: W.Words, hashes: np.ndarray) -> None:
        keys, first = np.unique(hashes, return_index=True)
        if len(self.known):
            at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
            new = self.known[at] != keys
            keys, first = keys[new], first[new]
        if not len(keys):
            return
        if len(self.known) + len(keys) > REMEMBERED and len(self.known):
            self._forget()
            return self._learn(words, hashes)
        raw = words.data.tobytes()
        spans = zip(words.starts[first].tolist(), words.ends[first].tolist())
        new = [raw[a:b].decode() for a, b in spans]
        plain = np.array([BETWEEN not in w for w in new])
        keys = np.concatenate([keys[plain], keys[~plain]])
        groups = [[w for w in new if BETWEEN not in w], [w for w in new if BETWEEN in w]]
        ids, length = map(np.concatenate, zip(*(self._encode_words(g) for g in groups if g)))
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, ids])
        keys = np.concatenate([self.known, keys])
        order = np.argsort(keys, kind="stable")  # merges sorted runs
        self.known = keys[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.length = np.concatenate([self.length, length])[order]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, ``end`` behind each; and where each text's ids begin, with the total last."""
        words = self._parts(W.read_words(texts))
        hashes = words.hashes()
        self._learn(words, hashes)
        at = np.searchsorted(self.known, hashes)
        length = self.length[at]
        # An end mark counts as one more word behind each text.
        ends = words.first[1:]
        begin = np.insert(self.begin[at], ends, len(self.ids))
        length = np.insert(length, ends, 1)
        stop = np.cumsum(length)
        source = np.repeat(begin - stop + length, length) + np.arange(int(stop[-1]) if len(stop) else 0)
        first = np.concatenate(([0], stop[ends + np.arange(len(ends))]))
        return np.append(self.ids, np.uint32(end))[source], first


class OpenWindows:
    """Windows by the room they have left; a segment tree finds the tightest that takes a piece."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.size
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the window with the least room of at least ``length``; its room and number."""
        node = length + self.size
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.size
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node >>= 1
                self.filled[node] = 0
        return room, window


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Window and offset of each piece; longest pieces go first, equal ones in their order."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened, count = OpenWindows(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room, into = opened.take(need) or (capacity, count)
        count += into == count
        window[i], offset[i] = into, capacity - room
        if room > need:
            opened.add(room - need, into)
    return window, offset


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = CAPACITY,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize every document, end it with ``end_id``, and pack all into windows of ``capacity`` tokens.

    Returns one row for each piece of a document: its id, ``start`` (tokens of
    the document before it), ``length``, ``tokens`` (little-endian unsigned
    32-bit ids), ``doc_tokens``, ``sequence_id`` and the ``offset`` there.
    Windows are filled from offset 0 without gaps. A null or empty text is the
    end mark alone. Other columns of the input are left out. The tokenizer must
    drop white space and never join words across it.

    The pieces are stored in the shared checkpoint folder before they are packed.
    """
    groups = H.text_bytes(docs, text_column) // GROUP_BYTES + 1
    key = docs.schema[id_column].dataType
    fields = [("start", T.LongType()), ("length", T.LongType()), ("tokens", T.BinaryType()), ("doc_tokens", T.LongType())]
    piece = [T.StructField(id_column, key), *(T.StructField(*f) for f in fields)]
    dealt = T.StructType([*piece, T.StructField("_row", T.LongType()), T.StructField("group", T.LongType())])

    def cut(batches) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokens(tokenizer_file)
        for batch in batches:
            for part in W.slices(batch, text_column):
                ids, first = tokenizer.encode(part[text_column], end_id)
                total = np.diff(first)
                pieces = -(-total // capacity)
                doc = np.repeat(np.arange(part.num_rows), pieces)
                start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                low = first[doc] + start
                length = np.minimum(total[doc] - start, capacity)
                tokens = [ids[a:a + n].tobytes() for a, n in zip(low.tolist(), length.tolist())]
                # A long document's pieces go to different groups, and so do rows that share an id or have none.
                row = np.asarray(part["_row"])[doc]
                group = W.combine(row.astype(np.uint64), start.astype(np.uint64)) % np.uint64(groups)
                yield pa.RecordBatch.from_arrays(
                    [part[id_column].take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(tokens, pa.binary()),
                     pa.array(total[doc]), pa.array(row), pa.array(group.astype(np.int64))], names=dealt.names)

    def fill(group: pa.Table) -> pa.Table:
        number = group["group"][0].as_py()
        group = group.sort_by([(id_column, "ascending"), ("start", "ascending"), ("_row", "ascending")])
        window, offset = best_fit(np.asarray(group["length"]), capacity)
        return (group.drop_columns(["_row", "group"]).append_column("sequence_id", pa.array(window * groups + number))
                .append_column("offset", pa.array(offset)))

    # Rows may be numbered otherwise when a task runs again, so groups are settled before anything reads them.
    path = new_run_folder(docs.sparkSession, "pieces")
    numbered = docs.select(id_column, text_column, F.monotonically_increasing_id().alias("_row"))
    numbered.mapInArrow(cut, dealt).write.parquet(path)
    pieces = docs.sparkSession.read.schema(dealt).parquet(path)
    out = T.StructType([*piece, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.groupBy("group").applyInArrow(fill, out)
