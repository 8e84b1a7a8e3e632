"""The two feed merges: batch staging and stream staging into the fact.

Both share one path: type the raw staging text, drop NULL keys, keep the
newest version per key, stamp the load instant and the feed tag, then upsert.
They differ only in the tag and in what they read (one day of daily staging,
or the whole, never-cleared stream staging history).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from requestmart import schema as S
from requestmart.operators.conform import drop_null_keys, stamp_load, typed_projection
from requestmart.operators.dedup import latest_per_key
from requestmart.operators.upsert import upsert


def merge_source(staging: DataFrame, feed: str, loaded_at: datetime) -> DataFrame:
    """Typed, keyed, newest-version staging rows tagged with the feed and load instant."""
    return stamp_load(latest_per_key(drop_null_keys(typed_projection(staging))), feed, loaded_at)


def merge_batch(fact: DataFrame, staging: DataFrame, loaded_at: datetime, **options) -> DataFrame:
    """The fact after upserting one day of daily staging as the batch feed."""
    return upsert(fact, merge_source(staging, S.BATCH, loaded_at), **options)


def merge_stream(fact: DataFrame, staging: DataFrame, loaded_at: datetime, **options) -> DataFrame:
    """The fact after upserting the whole stream staging history as the stream feed."""
    return upsert(fact, merge_source(staging, S.STREAMING, loaded_at), **options)
