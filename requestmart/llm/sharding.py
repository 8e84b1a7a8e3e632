"""Split a table into contiguous shards of equal size in bytes.

Rows are laid out along one line in the order of a key. Each partition's total
gives where the partition begins on that line; a row's place is the running sum
inside its partition on top of that. Cuts at equal distances make the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from requestmart.session import new_run_folder

# Equal rows are kept in one shard if together they take less than this share of one.
TOGETHER = 0.01
PLACED = ["shard", "slot"]


def shard_by_bytes(rows: DataFrame, shards: int, size_column: str, group_column: str, id_column: str,
                   partitions: int | None = None) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0 without gaps).

    Shards are contiguous in the order of ``group_column``, then ``id_column``,
    and differ from an equal share by one row at most, or by 1 % where a cut
    would part a small group: rows equal in ``group_column`` stay together
    unless the group is larger than that. Null sizes count as zero. Input
    columns named ``shard`` or ``slot`` are replaced. The rows are written once
    to the shared checkpoint folder, so that partition totals and rows agree.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in PLACED]
    size = F.coalesce(F.col("row")[size_column].cast("long"), F.lit(0))
    key = [F.col("row")[group_column], F.col("row")[id_column]]
    line = rows.select(F.struct(*names).alias("row"))
    line = line.repartitionByRange(*([partitions] if partitions else []), *key)
    path = new_run_folder(spark, "shards")
    line.select("row", size.alias("size"), F.spark_partition_id().alias("part")).write.parquet(path)
    line = spark.read.parquet(path)

    # One row for each partition: where it begins, in bytes and in rows.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = line.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.max("size").alias("most"))
    begin = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
                          F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"))
    whole, most = totals.agg(F.coalesce(F.sum("bytes"), F.lit(0)), F.coalesce(F.max("most"), F.lit(0))).first()
    target = max(int(whole), 1) / shards
    inside = Window.partitionBy("part").orderBy(*key)
    up_to = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = line.join(F.broadcast(begin), "part").select(
        "row", "size",
        (F.col("first_byte") + F.sum("size").over(up_to) - F.col("size")).alias("at"),
        (F.col("first_row") + F.row_number().over(inside) - 1).alias("number"))

    # A cut falls into one group at most; small ones go whole to where they begin.
    shard = lambda at: F.least(F.floor(at / F.lit(target)), F.lit(shards - 1)).cast("int")
    group = F.col("row")[group_column]
    cut = placed.where(shard(F.col("at")) < shard(F.col("at") + F.col("size"))).select(group.alias("cut_group")).distinct()
    parted = (placed.join(F.broadcast(cut), group.eqNullSafe(F.col("cut_group"))).groupBy("cut_group")
              .agg(F.min("at").alias("group_at"), F.sum("size").alias("group_size"))
              .where(F.col("group_size") <= max(int(most), target * TOGETHER)))
    placed = placed.join(F.broadcast(parted), group.eqNullSafe(F.col("cut_group")), "left").select(
        "row", "number", shard(F.coalesce("group_at", "at")).alias("shard"))
    first = placed.groupBy("shard").agg(F.min("number").alias("first_number"))
    return placed.join(F.broadcast(first), "shard").select(
        *(F.col("row")[c].alias(c) for c in names), "shard", (F.col("number") - F.col("first_number")).alias("slot"))
