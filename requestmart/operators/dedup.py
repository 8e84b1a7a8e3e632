"""Keep the newest version of each request.

The winner per key is the row with the greatest version; ties are broken by
the remaining columns in schema order, each descending with NULL lowest, so
the choice never depends on arrival order or partitioning.

This is written as ``groupBy(key).agg(max(struct(...)))`` rather than a
``row_number`` window: the aggregate combines map-side, so a key that holds a
large share of all rows is reduced to one row per task before the shuffle,
instead of landing whole in one sorting task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.sizing import fits_broadcast

_WINNER = "__winner"


def latest_per_key(
    df: DataFrame,
    key: str = S.KEY,
    version: str = "etl_extracted_at",
    order_first: Sequence[str] = (),
) -> DataFrame:
    """One row per non-NULL key: the greatest by ``(*order_first, version, rest...)``.

    Struct comparison orders fields left to right with NULL below any value,
    which is exactly "descending, NULL lowest" for the maximum. Columns listed
    in ``order_first`` rank ahead of the version; they are kept in the output.
    """
    others = [c for c in df.columns if c not in (key, version, *order_first)]
    ordering = [*order_first, version, *others]
    winners = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(*[F.col(c) for c in ordering])).alias(_WINNER))
    )
    return winners.select(key, *[F.col(f"{_WINNER}.{c}").alias(c) for c in ordering]).select(*df.columns)


def latest_of_few_repeated(df: DataFrame, key: str = S.KEY, order_first: Sequence[str] = (),
                           broadcast_repeated: bool | None = None) -> DataFrame:
    """The rows of :func:`latest_per_key`, for tables in which most keys occur once.

    A row with a key of its own wins unseen. So keys are counted first, and only rows of repeated keys are sorted
    and shuffled whole. If these keys are too many for a broadcast, all rows are.
    """
    keyed = df.where(F.col(key).isNotNull())
    repeated = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key).checkpoint()
    if repeated.isEmpty():
        return keyed
    if not (fits_broadcast(repeated) if broadcast_repeated is None else broadcast_repeated):
        return latest_per_key(df, key, order_first=order_first)
    several = keyed.join(F.broadcast(repeated), key, "left_semi")
    return keyed.join(F.broadcast(repeated), key, "left_anti").unionByName(latest_per_key(several, key, order_first=order_first))
