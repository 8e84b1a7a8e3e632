"""Draw the texts that a classifier learns from.

Labels are small and texts are large, so the sample is drawn among the labels.
Only its ids are sent to the texts; the others are never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1_000_003


def labelled_texts(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str, rows: int, seed: int = 7) -> DataFrame:
    """``id``, ``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents, chosen by a hash of the id.

    Other and null labels are left out, an id with both labels has the greater one, and null texts are empty.
    """
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(label_column).cast("int").alias("label"))
    sample = known.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(SCALE)) < int(SCALE * min(1.0, rows / max(known.count(), 1))))
    return docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")).join(F.broadcast(sample), "id")
