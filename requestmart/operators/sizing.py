"""Measured sizes, so a broadcast is only chosen for a side of proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured payload a join side may have to be broadcast.
DEFAULT_BROADCAST_LIMIT_BYTES = 128 * 1024 * 1024

# What a key takes in a broadcast hash table besides its own bytes.
HASHED_KEY_BYTES = 64

_FIXED_WIDTH = {
    T.LongType: 8,
    T.DoubleType: 8,
    T.TimestampType: 8,
    T.TimestampNTZType: 8,
    T.DateType: 4,
    T.IntegerType: 4,
    T.BooleanType: 1,
}


def _width(field: T.StructField):
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
    for kind, width in _FIXED_WIDTH.items():
        if isinstance(field.dataType, kind):
            return F.lit(width)
    return F.coalesce(F.octet_length(F.to_json(F.struct(F.col(field.name)))), F.lit(0))


def row_bytes(df: DataFrame):
    """Payload bytes of one row of ``df`` as a column expression."""
    return sum((_width(f) for f in df.schema.fields), F.lit(16))


def measure(df: DataFrame) -> tuple[int, int]:
    """Exact row count and payload bytes of ``df``, in one distributed pass."""
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(row_bytes(df)).alias("bytes")).first()
    return int(row["rows"]), int(row["bytes"] or 0)


def fits_broadcast(df: DataFrame, limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> bool:
    _, size = measure(df)
    return size <= limit_bytes
