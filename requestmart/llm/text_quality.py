"""Score texts for quality with vectors of words and character sequences, learned from labelled texts.

Words, pairs of neighbouring words and short character sequences are hashed to
a table of vectors. A text is the average of its vectors, and a softmax layer
turns that into a probability. Vectors and layer are learned together by
stochastic gradient descent on a bounded sample of the labelled texts.

For scoring, every vector is multiplied with the layer beforehand. What a worker
needs is then one small table, however many texts were learned from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestmart.llm import words as W
from requestmart.llm.labelled import labelled_texts

# At most about this many labelled texts are learned from.
LABELLED_ROWS = 6_000
BUCKETS = 1 << 18
DIMENSIONS = 8
CHARACTERS = (3, 4)
PASSES = 3
# Few texts are passed over more often, until this many steps were taken.
STEPS = 400
BATCH = 32
RATE = 1.0
# A word that follows itself. Hashed like other pairs, repetition would look different for each word.
AGAIN = np.uint64(1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, word pairs and character sequences, and the number of the text each one is from."""
    words = W.read_words(texts)
    keys, owner = words.hashes(), words.owner()
    pairs = np.where(keys[1:] == keys[:-1], AGAIN, W.combine(keys[:-1], keys[1:]))
    together = owner[1:] == owner[:-1]
    found, of = [keys, pairs[together]], [owner, owner[1:][together]]
    # Sequences begin at every character; they take in the spaces beside words but don't leave their text.
    data = words.data[:-8]
    at = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.asarray(pc.binary_length(texts.cast(pa.large_string())).fill_null(0), np.int64)
    text = np.repeat(np.arange(len(texts)), size)[at]
    for n in CHARACTERS:
        begin, end = at[:-n], at[n:]
        whole = text[:-n] == text[n:]
        found.append(W.hash_ranges(words.data, begin[whole], end[whole]) + np.uint64(n))
        of.append(text[:-n][whole])
    return (W.mix(np.concatenate(found)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(of)


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> np.ndarray:
    """Learn from texts with labels 0 and 1; returns what each bucket adds to the two classes, and the bias in the last row."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    each, done = -(-len(texts) // BATCH), 0
    passes = max(PASSES, -(-STEPS // each))
    steps = passes * each
    for _ in range(passes):
        order = random.permutation(len(texts))
        for low in range(0, len(order), BATCH):
            chosen = np.sort(order[low:low + BATCH])
            bucket, owner = features(texts.take(pa.array(chosen)))
            weight = (1 / np.maximum(np.bincount(owner, minlength=len(chosen)), 1))[owner]
            own = vectors[bucket]
            average = np.stack([np.bincount(owner, weight * own[:, d], len(chosen)) for d in range(DIMENSIONS)], axis=1)
            error = softmax(average @ layer.T + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            pull = np.stack([np.bincount(bucket, weight * error[owner, c], BUCKETS) for c in range(2)], axis=1)
            touched = np.flatnonzero(pull[:, 0])
            rate = RATE * (1 - done / steps)
            vectors[touched] -= rate * (pull[touched] @ layer)
            layer -= rate * (error.T @ average)
            bias -= rate * error.mean(axis=0)
            done += 1
    return np.vstack([vectors @ layer.T, bias]).astype(np.float32)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


class QualityModel:
    """What each bucket adds to the two classes; without it, every text gets the same score."""

    def __init__(self, table: np.ndarray | None, share: float = 0.0):
        self.table, self.share = table, share

    def score(self, text: Column) -> Column:
        """The probability that a whole text is of good quality; a null text scores like an empty one."""
        table = self.table
        if table is None:
            return F.lit(float(self.share))

        def chance(texts: pa.Array) -> pa.Array:
            done = [np.zeros(0)]
            for part in W.slices(pa.RecordBatch.from_arrays([texts], names=["text"])):
                bucket, owner = features(part["text"])
                count = np.maximum(np.bincount(owner, minlength=part.num_rows), 1)
                sums = np.stack([np.bincount(owner, table[bucket, c], part.num_rows) for c in range(2)], axis=1)
                done.append(softmax(sums / count[:, None] + table[-1])[:, 1])
            return pa.array(np.concatenate(done), pa.float64())

        chance.__annotations__ = {"texts": pa.Array, "return": pa.Array}
        return F.arrow_udf(chance, "double")(text)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", rows: int = LABELLED_ROWS, seed: int = 7) -> QualityModel:
    """Fit a model to the documents that ``labels`` marks: 1 is good, 0 is not; other and null labels are left out.

    The labels are sampled first, about ``rows`` of them by a hash of the id, and
    only the texts of the sample are moved, to one task. An id with both labels
    counts as good. If the sample lacks good or bad texts, the model gives every
    text the share of good ones (0 without any).
    """
    texts = labelled_texts(docs, labels, id_column, text_column, label_column, rows, seed)
    # Only an id that many documents share can bring more texts than that.
    texts = texts.limit(2 * rows)

    def learn(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches).sort_by([("id", "ascending"), ("text", "ascending")])  # whatever the order of arrival
        found = np.asarray(rows["label"]).astype(np.int64)
        both = 0 < found.sum() < len(found)
        table = fit(rows["text"].combine_chunks(), found, seed).tobytes() if both else None
        yield pa.RecordBatch.from_arrays([pa.array([table], pa.binary()), pa.array([found.mean() if len(found) else 0.0])], names=["table", "share"])

    learned = texts.repartition(1).mapInArrow(learn, "table binary, share double").first()
    if learned is None or learned["table"] is None:
        return QualityModel(None, learned["share"] if learned else 0.0)
    return QualityModel(np.frombuffer(learned["table"], np.float32).reshape(-1, 2))
