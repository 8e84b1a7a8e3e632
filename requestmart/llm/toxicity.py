"""Score texts for toxicity with gradient-boosted trees over dense features.

The features say how densely a text uses insults, how close they stand to words
that address the reader, and how much it shouts, punctuates and obfuscates. The
insults are a short general list and the words and word beginnings that mark
toxic texts among the labelled ones, in any language. Isotonic regression turns
the trees' output into a probability.

Labelled rows serve in three separate parts: for the lexicon, the trees and the
calibration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart.llm import words as W

# General insults in four languages.
INSULTS = """
    asshole bastard bitch clown creep cretin disgusting dumb fool freak garbage idiot imbecile jerk liar loser moron
    pathetic pig scum shit sick stupid trash ugly vermin worthless
    abschaum arschloch blöd dumm dummkopf idioten müll schwein trottel versager wertlos widerlich
    abruti connard crétin dégoûtant imbécile minable ordure salaud stupide
    asco basura cerdo escoria estúpido idiota imbécil inútil patético
""".split()
# Words that address the reader.
ADDRESS = "you your yours yourself u du dich dir dein deine euch tu te toi ton ta tes vous votre tú ti tus usted ustedes".split()
NEAR = 5  # words between an insult and an address
BEGINNINGS = (4, 5, 6)  # bytes
LEXICON_SIZE = 20_000
# At most about this many labelled rows are used.
LABELLED_ROWS = 100_000
FEATURES = ["insults", "insult_density", "marked", "marked_density", "addressed", "capitals", "punctuation", "inside_symbols", "digits_inside", "words"]
_KIND = np.zeros(256, np.uint8)  # 1: capital, 2: punctuation, 3: digit
_KIND[[b for b in range(128) if chr(b).isupper()]] = 1
_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
_KIND[[b for b in range(128) if chr(b).isdigit()]] = 3


def _hashes(words: list[str]) -> np.ndarray:
    return np.sort(W.read_words(pa.array(words), lower=True, plain=True).hashes())


def _within(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys


def _beginnings(words: W.Words) -> Iterator[np.ndarray]:
    """Hashes of the first bytes of each word; told apart from whole words of that length."""
    for n in BEGINNINGS:
        yield W.mix(W.hash_ranges(words.data, words.starts, np.minimum(words.ends, words.starts + n)) + np.uint64(n))


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text."""
    words = W.read_words(pc.utf8_lower(texts.cast(pa.large_string())), lower=True, plain=True)
    keys, first = words.hashes(), words.first
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[first]).astype(float)
    insult, address = _within(keys, _hashes(INSULTS)), _within(keys, _hashes(ADDRESS))
    marked = _within(keys, lexicon)
    for begin in _beginnings(words):
        marked |= _within(begin, lexicon)
    # Addresses within reach of each word; texts end the reach.
    total = np.concatenate(([0], np.cumsum(address)))
    at = np.arange(len(keys))
    owner = words.owner()
    low, high = np.maximum(at - NEAR, first[owner]), np.minimum(at + NEAR + 1, first[owner + 1])
    close = (insult | marked) & (total[high] > total[low])
    count = np.maximum(words.counts(), 1).astype(float)

    raw = W.read_words(texts)
    kind = _KIND[raw.data]
    inner = np.zeros(len(kind), bool)  # bytes with a letter on both sides
    letter = (kind < 2) & (raw.data > 32)
    inner[1:-1] = letter[:-2] & letter[2:]
    bounds = np.concatenate(([0], np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0), np.int64))))
    size = np.maximum(np.diff(bounds), 1)
    share = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds]) / size
    return np.stack([
        per_text(insult), per_text(insult) / count, per_text(marked), per_text(marked) / count, per_text(close) / count,
        share(kind == 1), share(kind == 2), share((kind == 2) & inner), share((kind == 3) & inner), np.log1p(words.counts())], axis=1)


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_SIZE) -> np.ndarray:
    """Words and word beginnings that stand in toxic texts ten times as often as in others; ``size`` of them at most."""

    def present(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch):
                words = W.read_words(pc.utf8_lower(part["text"].cast(pa.large_string())), lower=True, plain=True)
                toxic = np.asarray(part["label"])[words.owner()]
                for keys in (words.hashes(), *_beginnings(words)):
                    pairs = np.unique(np.stack([words.owner(), keys.view(np.int64), toxic], axis=1), axis=0)
                    keys, times = np.unique(pairs[:, 1:], axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(times)], names=["word", "label", "times"])

    totals = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return np.zeros(0, np.uint64)
    counts = labelled.select("text", F.col("label").cast("long").alias("label")).mapInArrow(present, "word long, label long, times long")
    times = lambda label: F.sum(F.when(F.col("label") == label, F.col("times")).otherwise(0))
    rate = ((F.col("toxic") + 0.5) / totals[1]) / ((F.col("clean") + 0.5) / totals[0])
    best = (counts.groupBy("word").agg(times(1).alias("toxic"), times(0).alias("clean"))
            .where((F.col("toxic") >= 3) & (rate >= 10) & (F.col("toxic") >= F.col("clean")))
            .orderBy(F.desc("toxic"), "clean", "word").limit(size))
    return np.sort(np.array([r["word"] for r in best.select("word").collect()], np.int64).view(np.uint64))


class ToxicityModel:
    """A lexicon, trees and their calibration; without trees, every text gets the same score."""

    def __init__(self, lexicon: np.ndarray, trees=None, calibration=None, share: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.share = lexicon, trees, calibration, share

    def describe(self, docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
        """Add the vector column ``features``."""
        lexicon = self.lexicon

        def add(batches) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in W.slices(batch, text_column):
                    names = [n for n in part.schema.names if keep_text or n != text_column]
                    yield pa.RecordBatch.from_arrays([*(part[n] for n in names), *map(pa.array, features(part[text_column], lexicon).T)],
                                                     names=[*names, *(f"feature_{f}" for f in FEATURES)])

        fields = [f for f in docs.schema.fields if keep_text or f.name != text_column]
        columns = [f"feature_{f}" for f in FEATURES]
        wide = docs.mapInArrow(add, T.StructType([*fields, *(T.StructField(c, T.DoubleType()) for c in columns)]))
        return VectorAssembler(inputCols=columns, outputCol="features").transform(wide).drop(*columns)

    def score(self, docs: DataFrame, text_column: str = "text", into: str = "score", keep_text: bool = True) -> DataFrame:
        """Add a score from 0 to 1 to every row; a null text scores like an empty one. A column named ``into`` is replaced."""
        # The models' own columns stay apart from the input's.
        names = [c for c in docs.columns if c != into and (keep_text or c != text_column)]
        boxed = docs.select(F.struct(*names).alias("row"), F.col(text_column).alias("text")) if names else docs.select(F.lit(0).alias("row"), "text")
        if self.trees is None:
            scored = boxed.withColumn("score", F.lit(self.share))
        else:
            scored = self.calibration.transform(_chance(self.trees.transform(self.describe(boxed, keep_text=False))))
            # Calibration has steps; the trees order texts within one.
            scored = scored.withColumn("score", F.greatest(F.lit(0.0), F.least(F.lit(1.0), 0.999 * F.col("prediction") + 0.001 * F.col("chance"))))
        return scored.select(*(F.col("row")[n].alias(n) for n in names), F.col("score").alias(into))


def _chance(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("chance", vector_to_array("probability")[1]).drop("prediction")


def train(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", rows: int = LABELLED_ROWS, seed: int = 7) -> ToxicityModel:
    """Fit a model to labelled texts: 1 is toxic, 0 is not, rows with other or null labels are left out.

    Of more than ``rows`` labelled texts, a random sample of about that many is
    used. With too few texts of either kind to fit trees, the model gives every
    text the share of toxic ones (0 without any).
    """
    labelled = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(label_column).cast("double").alias("label"))
    total, toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    labelled = labelled.withColumn("part", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_003)))
    labelled = labelled.where(F.col("part") < F.lit(1_000_003 * min(1.0, rows / max(total, 1)))).withColumn("part", F.col("part") % 5).checkpoint()
    kinds = {(r["part"] // 2, r["label"]) for r in labelled.select("part", "label").distinct().collect()}
    if len(kinds) < 6:
        return ToxicityModel(np.zeros(0, np.uint64), share=toxic / total if total else 0.0)
    model = ToxicityModel(learn_lexicon(labelled.where("part < 2")))
    rest = model.describe(labelled.where("part >= 2"), keep_text=False).checkpoint()
    model.trees = GBTClassifier(maxDepth=4, maxIter=20, stepSize=0.3, seed=seed).fit(rest.where("part < 4").coalesce(4))
    chances = _chance(model.trees.transform(rest.where("part = 4")))
    model.calibration = IsotonicRegression(featuresCol="chance").fit(chances.select("chance", "label").coalesce(1))
    return model
