"""Keyed upsert of a deduplicated source into the fact, and what it changes.

Match rules: a target row whose key equals a source key is replaced by the
source row in every column, NULLs included (or, with ``only_if_newer``, only
when the source version is strictly newer). A target key present twice yields
two identical rows. Source keys absent from the target are inserted once.
Other target rows stay; nothing is deleted.

Two physical plans compute the same rows:

* small source (measured, see :mod:`requestmart.operators.sizing`): the
  source is broadcast, the fact streams through a hash probe and is never
  shuffled; inserts come from a semi join of the fact's key column against the
  broadcast keys, whose output is bounded by the source size;
* large source: one shuffled full outer join on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestmart import schema as S
from requestmart.operators.sizing import DEFAULT_BROADCAST_LIMIT_BYTES, fits_broadcast

_S = "__src_"
_IN_SOURCE = "__in_source"
_IN_TARGET = "__in_target"


def _replace_condition(only_if_newer: bool, version: str):
    hit = F.col(_IN_SOURCE).isNotNull()
    if not only_if_newer:
        return hit
    s_v, t_v = F.col(_S + version), F.col(version)
    return hit & s_v.isNotNull() & (t_v.isNull() | (s_v > t_v))


def choose_broadcast(source: DataFrame, broadcast_source: bool | None,
                     limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> bool:
    if broadcast_source is not None:
        return broadcast_source
    return fits_broadcast(source, limit_bytes)


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str = S.KEY,
    only_if_newer: bool = False,
    version: str = "etl_extracted_at",
    broadcast_source: bool | None = None,
) -> DataFrame:
    """Merge ``source`` (one row per non-NULL key) into ``target``."""
    cols = target.columns
    src = source.select(*cols)
    if broadcast_source is None:
        # Measured and joined more than once, but typed and deduplicated once.
        src = src.checkpoint()
    renamed = src.select(*[F.col(c).alias(_S + c) for c in cols], F.lit(True).alias(_IN_SOURCE))
    replace = _replace_condition(only_if_newer, version)

    if choose_broadcast(src, broadcast_source):
        probe = target.join(F.broadcast(renamed), F.col(key) == F.col(_S + key), "left")
        kept_or_replaced = probe.select(
            *[F.when(replace, F.col(_S + c)).otherwise(F.col(c)).alias(c) for c in cols]
        )
        matched = target.select(key).join(F.broadcast(src.select(key)), key, "left_semi").distinct()
        inserted = src.join(F.broadcast(matched), key, "left_anti")
        return kept_or_replaced.unionByName(inserted)

    flagged = target.withColumn(_IN_TARGET, F.lit(True))
    joined = flagged.join(renamed, F.col(key) == F.col(_S + key), "full_outer")
    take_source = F.col(_IN_TARGET).isNull() | replace
    return joined.select(
        *[F.when(take_source, F.col(_S + c)).otherwise(F.col(c)).alias(c) for c in cols]
    )


def replace_rows(target: DataFrame, source: DataFrame, repeated: DataFrame | None = None, key: str = S.KEY,
                 broadcast_keys: bool = True, broadcast_repeated: bool = True, unmatched: DataFrame | None = None) -> DataFrame:
    """The rows of a plain :func:`upsert`, joining the target with the source's keys instead of its whole rows.

    A replaced row is the source row in every column, so source rows go to the
    result as they are. ``repeated`` holds ``(key, target_rows)`` of the source
    keys that the target has more than once; None says that there are none.
    ``unmatched`` may hold the target's keys that the source lacks, if they are
    few: then they are broadcast, and the target isn't shuffled.
    """
    if unmatched is not None:
        kept = target.join(F.broadcast(unmatched.select(F.col(key).alias(_S + key))), F.col(key).eqNullSafe(F.col(_S + key)), "left_semi")
    else:
        keys = source.select(key)
        kept = target.join(F.broadcast(keys) if broadcast_keys else keys, key, "left_anti")
    merged = kept.unionByName(source)
    if repeated is None:
        return merged
    more = source.join(F.broadcast(repeated) if broadcast_repeated else repeated, key)
    copies = F.explode(F.sequence(F.lit(2).cast("long"), F.col("target_rows")))
    return merged.unionByName(more.select(*source.columns, copies.alias("copy")).drop("copy"))


def matched_key_counts(target: DataFrame, source_keys: DataFrame, key: str = S.KEY,
                       broadcast_keys: bool = True) -> DataFrame:
    """``(key, target_rows)`` for every source key present in the target."""
    keys = F.broadcast(source_keys) if broadcast_keys else source_keys
    return target.select(key).join(keys, key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("target_rows")
    )


def merge_counts(target: DataFrame, source: DataFrame, key: str = S.KEY,
                 broadcast_source: bool | None = None) -> DataFrame:
    """One row: target rows updated, source keys inserted, and their sum.

    A target key present twice counts twice among the updates. NULL source
    keys count nowhere.
    """
    keys = source.where(F.col(key).isNotNull()).select(key).distinct()
    small = choose_broadcast(keys, broadcast_source)
    matched = matched_key_counts(target, keys, key, small)
    per_key = keys.join(F.broadcast(matched) if small else matched, key, "left")
    return per_key.agg(
        F.coalesce(F.sum("target_rows"), F.lit(0)).cast("long").alias("updated_rows"),
        F.count_if(F.col("target_rows").isNull()).cast("long").alias("inserted_rows"),
    ).withColumn("affected_rows", F.col("updated_rows") + F.col("inserted_rows"))


def stale_overwrites(fact: DataFrame, source: DataFrame, key: str = S.KEY,
                     version: str = "etl_extracted_at", broadcast_source: bool | None = None) -> DataFrame:
    """Fact rows a replaying merge would overwrite with an older source version."""
    staged = source.select(
        F.col(key).alias(_S + key),
        F.col(version).alias("staged_extracted_at"),
        F.col("status").alias("staged_status"),
    )
    small = choose_broadcast(staged, broadcast_source)
    joined = fact.join(F.broadcast(staged) if small else staged, F.col(key) == F.col(_S + key), "inner")
    return joined.where(F.col(version) > F.col("staged_extracted_at")).select(
        F.col(key),
        F.col(version).alias("fact_extracted_at"),
        F.col("staged_extracted_at"),
        F.col("status").alias("fact_status"),
        F.col("staged_status"),
    )
