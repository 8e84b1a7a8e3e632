"""Link documents whose sets of word shingles overlap, by a grouped prefix join.

Shingles are put in one global order, rare ones first. Two sets that overlap
enough share a shingle among the first few of each, its prefix. Shingles seen
once can't be shared, so most documents drop out before anything is joined.
Equal sets are one node. Nodes of equal size and prefix form a group, and only
groups are joined on the shingles of their prefix.

A shingle may stand in a large part of all documents, mostly near copies of each
other. So pairs are not listed outright: first every node is compared with one
node of its group, and every group with one group for each shingle and size
class. What this links is taken together, and a few groups drawn for each shingle
are compared with all others there. Of the groups still apart, a pair is only
looked at if its bitmaps allow a link: a set's bitmap holds, for each class
of shingle hashes, whether the set has an odd number of them. Two sets differ in
at least as many shingles as their bitmaps do in bits. The pairs left are then
expanded and compared in full.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestmart.llm import hashtables as H
from requestmart.llm import words as W
from requestmart.llm.components import components
from requestmart.session import brief_shuffles, new_run_folder

SHINGLE_WORDS = 5
PERCENT = 80
# 64-bit words of a set's bitmap.
BITMAP_WORDS = 8
# Groups of each shingle that are compared with all others there before pairs are looked for.
DRAWN = 8


def shingles(words: W.Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of some texts with the number of their text; a shorter text is one shingle."""
    hashes, counts = words.hashes(), words.counts()
    at = np.flatnonzero(W.fitting(words.first, length))
    owners, keys = [words.owner()[at]], [W.windows(hashes, length)[at] if len(at) else hashes[:0]]
    for n in range(1, length):
        texts = np.flatnonzero(counts == n)
        if len(texts):
            owners.append(texts)
            keys.append(W.windows(hashes, n)[words.first[texts]])
    return np.concatenate(owners), np.concatenate(keys)


def bitmap(keys: np.ndarray) -> np.ndarray:
    """For each class of hashes, whether an odd number of the keys fall in it, as whole numbers of 64 bits."""
    bits = 64 * BITMAP_WORDS
    odd = np.bincount((W.mix(keys) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _overlap(parts: Iterator[pa.RecordBatch], folder: str, percent: int) -> Iterator[pa.RecordBatch]:
    """Of pairs of stored sets, those that overlap enough."""
    opened: dict[str, np.ndarray] = {}

    def read(file: str, at: int, size: int) -> np.ndarray:
        if file not in opened:
            opened[file] = np.memmap(f"{folder}/{file}", dtype=np.uint64, mode="r")
        return opened[file][at:at + size]

    for part in parts:
        keep = np.zeros(part.num_rows, bool)
        last, left = None, None
        rows = zip(*(part[c].to_pylist() for c in ("file_a", "at_a", "shared_a", "n_a", "file_b", "at_b", "shared_b", "n_b")))
        for i, (file_a, at_a, size_a, n_a, file_b, at_b, size_b, n_b) in enumerate(rows):
            if last != (file_a, at_a):
                last, left = (file_a, at_a), read(file_a, at_a, size_a)
            right = read(file_b, at_b, size_b)
            small, large = (left, right) if size_a <= size_b else (right, left)
            both = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
            keep[i] = 100 * both >= percent * (n_a + n_b - both)
        yield part.select(["a", "b"]).filter(pa.array(keep))


def link_by_shingles(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     length: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: its id, ``n_shingles``, and ``component_id``, the smallest id reachable by links.

    Documents link when their sets of ``length``-word shingles (A-Z folded)
    share at least ``percent`` of their union. A text with fewer words is one
    shingle; null texts and texts without words have none and link with nothing.
    Ids are whole numbers; a row without an id links with nothing and has no
    component. Rows that repeat an id are kept, each with the component of its
    own text. Other columns are left out.
    """
    # Dozens of joins and counts follow each other; the next ones read only what was stored.
    with brief_shuffles(docs.sparkSession):
        return _link(docs, id_column, text_column, length, percent)


def _link(docs: DataFrame, id_column: str, text_column: str, length: int, percent: int) -> DataFrame:
    spark, folder = docs.sparkSession, H.mounted_folder(docs.sparkSession, "shingles")
    os.makedirs(f"{folder}/sets")
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranges = H.ranges_for(H.text_bytes(docs) / 6)

    def count(batches):
        for batch in batches:
            for part in W.slices(batch):
                keys = shingles(W.read_words(part["text"], lower=True), length)[1]
                yield keys, np.ones((len(keys), 1), np.int64)

    table = H.build(docs.mapInArrow(lambda b: H.packed(count(b), ranges, np.add), H.PACKED),
                    f"{folder}/counts", ranges, 1, np.add, lambda n: n[:, 0] > 1)

    def describe(batches) -> Iterator[pa.RecordBatch]:
        """Every document's set: its size, and for those that may have a partner where its repeated shingles are stored."""
        name, done = uuid.uuid4().hex, 0
        with open(f"{folder}/sets/{name}", "wb") as out:
            for batch in batches:
                for part in W.slices(batch):
                    owner, keys = shingles(W.read_words(part["text"], lower=True), length)
                    order = np.lexsort((keys, owner))
                    owner, keys = owner[order], keys[order]
                    new = np.ones(len(keys), bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
                    owner, keys = owner[new], keys[new]
                    times = table.find(keys)[1][:, 0]
                    size = np.bincount(owner, minlength=part.num_rows)
                    shared = np.bincount(owner[times > 1], minlength=part.num_rows)
                    known = np.asarray(part["id"].is_valid())
                    able = known & (size > 0) & (100 * shared >= percent * size)
                    first = np.searchsorted(owner, np.arange(part.num_rows + 1))
                    node, at, prefix, bits = ([None] * part.num_rows for _ in range(4))
                    for i in np.flatnonzero(able).tolist():
                        own, n = slice(first[i], first[i + 1]), int(size[i])
                        repeated = times[own] > 1
                        mine, often = keys[own][repeated], times[own][repeated]
                        node[i] = int(np.bitwise_xor.reduce(W.mix(keys[own])).view(np.int64))
                        bits[i] = bitmap(keys[own])
                        at[i] = done
                        out.write(mine.tobytes())
                        done += len(mine)
                        # The prefix has one shingle more than a partner's set may lack; those seen once lead it.
                        reach = n + percent * -n // 100 + 1 - (n - len(mine))
                        prefix[i] = mine[np.lexsort((mine, often))[:max(reach, 0)]].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [part["id"], pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array([name] * part.num_rows),
                         pa.array(at, pa.int64()), pa.array(shared, pa.int64()), pa.array(prefix, pa.list_(pa.int64())),
                         pa.array(bits, pa.list_(pa.int64()))],
                        names=["id", "n", "node", "file", "at", "shared", "prefix", "bits"])

    path = new_run_folder(spark, "shingle-sets")
    docs.mapInArrow(describe, "id long, n long, node long, file string, at long, shared long, prefix array<long>, bits array<long>").write.parquet(path)
    sets = spark.read.parquet(path)
    described = sets.where("node is not null")

    # Equal sets are one node; nodes of equal size and prefix are one group.
    nodes = described.groupBy("node").agg(
        F.min("id").alias("id"), F.min(F.struct("file", "at", "shared", "n", "bits")).alias("set"),
        F.min(F.xxhash64("n", "prefix")).alias("group")).checkpoint()
    # The fewer shingles a set has to itself, the likelier it is what others were copied from.
    own = F.col("set")["n"] - F.col("set")["shared"]
    nodes = nodes.withColumn("own", own / F.col("set")["n"])
    heads = nodes.groupBy("group").agg(F.min(F.struct("own", "node")).alias("first")).select("group", F.col("first.node").alias("head"), "first.own")
    grouped = nodes.drop("own").join(heads, "group")
    prefixes = (described.select("node", "n", "prefix").join(heads.select(F.col("head").alias("node"), "group", "own"), "node")
                .groupBy("group").agg(F.min("node").alias("head"), F.min("own").alias("own"), F.min("n").alias("n"), F.min("prefix").alias("prefix")))
    # Sizes in one class differ by less than a fifth, so its sets can overlap enough.
    index = prefixes.select("group", "head", "own", "n", F.floor(F.log("n") / F.log(F.lit(100 / percent))).alias("class"),
                            F.explode("prefix").alias("shingle")).checkpoint()

    # Sets can't share more than the repeated shingles of either, nor more than either has. With the smallest
    # sizes and the largest numbers of repeated shingles, this also rules out whole groups.
    most = "least(shared_a, shared_b)"
    able = f"100 * {most} >= {percent} * greatest(n_a + n_b - {most}, n_a, n_b)"

    # A set's bitmap, or of several sets the bits that all have and those that any has: pairs differ in so many at least.
    words = range(BITMAP_WORDS)
    differing = " + ".join(f"bit_count(all_a[{i}] & ~any_b[{i}]) + bit_count(all_b[{i}] & ~any_a[{i}])" for i in words)
    close = f"{able} and {100 + percent} * ({differing}) <= {100 - percent} * (n_a + n_b)"

    def side(df: DataFrame, x: str, on: str) -> DataFrame:
        return df.select(on, *(F.col(c).alias(f"{c}_{x}") for c in df.columns if c != on))

    def verified(pairs: DataFrame) -> DataFrame:
        for x in "ab":
            ends = nodes.select(F.col("node").alias(x), *(F.col("set")[c].alias(f"{c}_{x}") for c in ("file", "at", "shared", "n")),
                                *(F.col("set.bits").alias(f"{c}_{x}") for c in ("all", "any")))
            pairs = pairs.join(ends, x)
        return pairs.where(close).mapInArrow(lambda parts: _overlap(parts, f"{folder}/sets", percent), "a long, b long")

    hubs = (index.groupBy("shingle", "class").agg(F.min(F.struct("own", "head")).alias("first"))
            .select("shingle", "class", F.col("first.head").alias("hub")))
    near = (grouped.where("node != head").select(F.col("head").alias("a"), F.col("node").alias("b"))
            .union(index.join(hubs, ["shingle", "class"]).where("head != hub").select(F.col("hub").alias("a"), F.col("head").alias("b")))
            .distinct())
    links = verified(near).checkpoint()

    def apart(joined: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Nodes with their component, the groups cut by component, and these by each shingle that several components have."""
        placed = grouped.join(joined, "node", "left").select("node", "group", F.coalesce("component", "node").alias("part"), "set")
        inside = placed.groupBy("group", "part").agg(
            F.min("set.n").alias("n"), F.max("set.shared").alias("shared"),
            *(F.array(*(how(F.col("set.bits")[i]) for i in words)).alias(c) for c, how in (("all", F.bit_and), ("any", F.bit_or)))).checkpoint()
        meeting = index.select("shingle", "group").join(inside, "group")
        several = meeting.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
        return placed.select("node", "group", "part"), inside, meeting.join(several, "shingle").checkpoint()

    def members(groups: DataFrame, placed: DataFrame) -> DataFrame:
        """The pairs of nodes of some pairs of groups."""
        for x in "ab":
            groups = groups.join(side(placed, x, "node").withColumnRenamed("node", x), [f"group_{x}", f"part_{x}"])
        return groups.select("a", "b")

    # Groups drawn by hash for each shingle are compared with all others there, which unites most of what is linked.
    placed, inside, meeting = apart(components(links))
    drawn = (meeting.groupBy("shingle").agg(F.array_distinct(F.array(*(
                F.min(F.struct(F.xxhash64("group", "part", F.lit(i)), "group", "part")) for i in range(DRAWN)))).alias("drawn"))
             .select("shingle", F.explode("drawn").alias("drawn")).select("shingle", "drawn.group", "drawn.part").distinct()
             .join(inside, ["group", "part"]))
    pairs = ["group_a", "part_a", "group_b", "part_b"]
    groups = side(drawn, "a", "shingle").join(side(meeting, "b", "shingle"), "shingle").where(f"part_a != part_b and {close}").select(pairs).distinct()
    links = links.union(verified(members(groups, placed))).checkpoint()

    # What still lies apart is compared by each shingle, and inside a group whose first node isn't close to all others.
    placed, inside, meeting = apart(components(links))
    groups = side(meeting, "a", "shingle").join(side(meeting, "b", "shingle"), "shingle").where(f"part_a < part_b and {close}").select(pairs).distinct()
    torn = side(inside, "a", "group").join(side(inside, "b", "group"), "group").where(f"part_a < part_b and {close}")
    groups = groups.union(torn.select(F.col("group").alias("group_a"), "part_a", F.col("group").alias("group_b"), "part_b"))
    joined = components(links.union(verified(members(groups, placed))))

    whole = nodes.join(joined, "node", "left").select("node", "id", F.coalesce("component", "node").alias("part"))
    smallest = whole.groupBy("part").agg(F.min("id").alias("smallest"))
    ids = whole.join(smallest, "part").select("node", "smallest")
    return sets.join(ids, "node", "left").select(
        F.col("id").cast(T.LongType()).alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("smallest", "id").alias("component_id"))
