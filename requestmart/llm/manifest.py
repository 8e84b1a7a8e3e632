"""A tree of digests over a table, so that any copy of a row can be checked against one published value.

Rows of a group are numbered in order, and each run of ``fan_out`` neighbours
gets a parent, whose digest covers theirs; parents get parents until one node is
left. The groups' top nodes are joined in the same way under the root. A row's
proof lists the digests that stand beside its ancestors: with them and the row
alone, anyone can compute the root again.

On every level, nodes are joined with their siblings by computed numbers; the
rows in the first place of each run then stand for the parents. Each level is
stored, and only digests are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from requestmart.session import new_run_folder

FAN_OUT = 3
PROOF = "array<struct<before: string, after: string>>"


def sha256(*parts: Column) -> Column:
    """The digest, in lower-case hexadecimal, of texts put together."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_digest(*columns: Column | str) -> Column:
    """A row's digest; each value is marked with its length, so that values can't move between columns."""
    marked = lambda text: F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return sha256(*(marked((F.col(c) if isinstance(c, str) else c).cast("string")) for c in columns))


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, level: sha256(level["before"], below, level["after"]))


def proof_digest(proof: Column) -> Column:
    """The digest of all digests in a proof, from the leaf up and from left to right."""
    return sha256(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _numbered(rows: DataFrame, path: str) -> DataFrame:
    """Add ``i``, a row's number among those of its ``tree`` in the order of ``place``, and ``nodes``, their count."""
    ranged = _stored(rows.repartitionByRange("tree", "place").withColumn("part", F.spark_partition_id()), path)
    parts = Window.partitionBy("tree")
    earlier = parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begin = ranged.groupBy("part", "tree").agg(F.count("*").alias("rows")).select(
        "part", "tree", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begin"), F.sum("rows").over(parts).alias("nodes"))
    inside = F.row_number().over(Window.partitionBy("part", "tree").orderBy("place"))
    return ranged.join(begin, ["part", "tree"]).withColumn("i", F.col("begin") + inside - 1).drop("part", "begin", "place")


def _with_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Add the digests that stand ``before`` and ``after`` a node in its run."""
    slot = F.col("i") % fan_out
    joined = nodes
    for shift in range(1, fan_out):
        sibling = nodes.select("tree", F.col("i").alias("sibling"), F.col("digest").alias(f"digest_{shift}"))
        joined = joined.withColumn("sibling", F.col("i") - slot + (slot + shift) % fan_out).join(sibling, ["tree", "sibling"], "left").drop("sibling")
    beside = lambda wrapped: F.concat_ws("", *(
        F.when((slot + s >= fan_out) == F.lit(wrapped), F.col(f"digest_{s}")) for s in range(1, fan_out)))
    return joined.select(*nodes.columns, beside(True).alias("before"), beside(False).alias("after"))


def _climb(leaves: DataFrame, folder: str, fan_out: int) -> list[DataFrame]:
    """The stored levels of all trees, leaves first. A tree's top node stands on the last level it reaches."""
    levels = [_stored(_with_siblings(leaves, fan_out), f"{folder}/0")]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        parents = levels[-1].where((F.col("nodes") > 1) & (F.col("i") % fan_out == 0)).select(
            "tree", F.floor(F.col("i") / fan_out).alias("i"), F.ceil(F.col("nodes") / fan_out).alias("nodes"),
            sha256(F.col("digest"), F.col("after")).alias("digest"))
        # Stored first, as every node is read once more for each sibling.
        parents = _stored(parents, f"{folder}/nodes-{len(levels)}")
        levels.append(_stored(_with_siblings(parents, fan_out), f"{folder}/{len(levels)}"))
        most = -(-most // fan_out)
    return levels


def _descend(levels: list[DataFrame], tops: DataFrame, fan_out: int) -> DataFrame:
    """Give every leaf its proof: that of its tree's top node, below it the siblings on the way down.

    ``tops`` has ``tree``, ``proof`` and other columns, which leaves take over.
    """
    handed = [c for c in tops.columns if c != "tree"]
    own = F.array(F.struct("before", "after"))
    down = None
    for number in reversed(range(len(levels))):
        level = levels[number]
        keep = [c for c in level.columns if c not in ("before", "after", "digest", "nodes")] if number else [
            c for c in level.columns if c not in ("before", "after")]
        proved = level.where("nodes = 1").join(tops, "tree").select(*keep, *handed)
        if down is not None:
            above = down.withColumnRenamed("i", "parent")
            below = level.where("nodes > 1").withColumn("parent", F.floor(F.col("i") / fan_out)).join(above, ["tree", "parent"])
            below = below.withColumn("proof", F.concat(own, "proof"))
            proved = proved.union(below.select(*keep, *handed))
        down = proved
    return down


def add_proofs(rows: DataFrame, group: str, order: str, digest: str, fan_out: int = FAN_OUT) -> DataFrame:
    """Build the tree and add ``subroot`` (the group's top digest), ``root`` and ``proof`` to every row.

    ``digest`` names a column of row digests, as ``row_digest`` makes them. Rows
    are numbered within their ``group`` by ``order``, null first; where it
    repeats, by the digest, so that the tree doesn't depend on how rows are
    stored. Groups follow one another as text, null first. ``proof`` is an array
    from the row up; each element holds what stands ``before`` and ``after`` the
    node. A group's last run may be shorter than ``fan_out``, also a single node.

    Rows with a null digest count like an empty one. Columns of the three added
    names are replaced; all others stay, whatever their names. An empty table
    gives an empty result. All levels stay in the shared checkpoint folder.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be 2 or more")
    spark: SparkSession = rows.sparkSession
    folder = new_run_folder(spark, "manifest")
    names = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    value = F.coalesce(F.col(digest), F.lit(""))
    # One text that sorts like the group and, unlike null, equals itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _stored(rows.select(F.struct(*names).alias("row"), tree.alias("tree"), F.struct(F.col(order), value).alias("place"),
                                 value.alias("digest")), f"{folder}/rows")
    leaves = _stored(_numbered(leaves, f"{folder}/ranges"), f"{folder}/leaves")
    levels = _climb(leaves, f"{folder}/levels", fan_out)

    top_nodes = reduce(DataFrame.union, (level.where("nodes = 1").select("tree", "digest") for level in levels))
    groups = top_nodes.select(F.struct("tree").alias("row"), F.lit("").alias("tree"), F.struct("tree").alias("place"), "digest")
    groups = _stored(_numbered(groups, f"{folder}/group-ranges"), f"{folder}/groups")
    upper = _climb(groups, f"{folder}/upper", fan_out)
    root = upper[-1].where("nodes = 1").select("digest").first()
    crown = spark.createDataFrame([("", [], root[0] if root else None)], f"tree string, proof {PROOF}, root string")
    tops = _descend(upper, crown, fan_out).select(F.col("row")["tree"].alias("tree"), F.col("digest").alias("subroot"), "proof", "root")
    proved = _descend(levels, _stored(tops, f"{folder}/tops"), fan_out)
    return proved.select(*(F.col("row")[n].alias(n) for n in names), "subroot", "root", "proof")
