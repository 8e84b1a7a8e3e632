"""Link near-duplicate embeddings by hashing them to points of the E8 lattice.

Several tables each project the unit vectors to eight dimensions at random and
take the nearest lattice point as a cell. A vector also enters the neighbouring
cells that it lies closest to, so near vectors on two sides of a border still
meet. Vectors that share a cell are compared by their true cosine.

A pair may meet in many cells. It counts in the first of them only, which both
vectors' cells tell, so links are counted without listing pairs: tasks hand out
each vector's number of links and one link towards its cluster.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestmart.llm.components import components
from requestmart.llm.hashtables import mounted_folder
from requestmart.llm.words import combine

LEAST_COSINE = 0.93
TABLES = 8
NEIGHBOURS = 3
# Lattice cells per unit length; larger values make smaller cells.
SCALE = 1.0
# Vectors of one cell that are compared at once; larger cells are cut into parts.
BLOCK = 1000


def shortest_vectors() -> np.ndarray:
    """The 240 lattice points next to the origin."""
    pairs = [np.bincount([i, j], [a, b], 8) for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    halves = [x for x in itertools.product((-0.5, 0.5), repeat=8) if sum(x) % 2 == 0]
    return np.array([*pairs, *halves])


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The E8 point nearest to each row: whole numbers, or all shifted by a half, with an even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        off = (x - near)[odd]
        worst = np.abs(off).argmax(axis=1)
        near[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    nearer = ((x - half) ** 2).sum(axis=1) < ((x - whole) ** 2).sum(axis=1)
    return np.where(nearer[:, None], half, whole)


def cells(vectors: np.ndarray, tables: int, neighbours: int, scale: float) -> np.ndarray:
    """For each unit vector and table, the hashes of its own cell and the nearest neighbouring ones."""
    around = shortest_vectors()
    out = np.zeros((len(vectors), tables, neighbours + 1), np.uint64)
    for table in range(tables):
        towards = np.random.default_rng(table).standard_normal((vectors.shape[1], 8)) * scale
        x = vectors @ towards
        own = nearest_points(x)
        closest = np.argsort(-((x - own) @ around.T), axis=1, kind="stable")[:, :neighbours]
        for i in range(neighbours + 1):
            point = own if i == 0 else own + around[closest[:, i - 1]]
            key = np.full(len(x), table, np.uint64)
            for column in (2 * point).astype(np.int64).view(np.uint64).T:
                key = combine(key, column)
            out[:, table, i] = key
    return out


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; the largest component is scaled first so that squares stay finite."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors ** 2).sum(axis=1, keepdims=True))


def _first_meeting(a: np.ndarray, b: np.ndarray, here: np.uint64) -> np.ndarray:
    """Whether ``here`` is the first cell, by table and hash, that the vectors of each pair share."""
    open_, first = np.ones(len(a), bool), np.zeros(len(a), bool)
    top = np.iinfo(np.uint64).max
    for table in range(a.shape[1]):
        left, right = a[open_, table], b[open_, table]
        shared = np.where((left[:, :, None] == right[:, None, :]).any(axis=2), left, top).min(axis=1)
        first[np.flatnonzero(open_)[shared == here]] = True
        open_[np.flatnonzero(open_)[shared != top]] = False
        if not open_.any():
            break
    return first


def link_by_cosine(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                   least_cosine: float = LEAST_COSINE, tables: int = TABLES, neighbours: int = NEIGHBOURS,
                   scale: float = SCALE) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link when their cosine is at least ``least_cosine``
    and they share a lattice cell. ``component_id`` is the smallest id
    reachable by links. Vectors link with nothing if they or their label are
    null, if they are zero or empty, or hold null or non-finite components;
    vectors of different lengths never link. Equal vectors always link. Ids are
    whole numbers; rows without one link with nothing. Other columns are left out.
    """
    spark, folder = rows.sparkSession, mounted_folder(rows.sparkSession, "lattice")
    os.makedirs(folder)
    vector = F.col(vector_column).cast("array<double>")
    sound = (F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & (F.size(vector) > 0)
             & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0))
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), vector.alias("vector"),
                       F.coalesce(sound, F.lit(False)).alias("sound"))
    # Equal vectors of a label are one node.
    rows = rows.withColumn("node", F.when(F.col("sound"), F.xxhash64("label", "vector")))
    nodes = rows.where("sound").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"), F.first("label").alias("label"))
    width = tables * (neighbours + 1)

    def describe(batches) -> Iterator[pa.RecordBatch]:
        """Store every node's unit vector and cells; one row for each cell it enters."""
        name, done = uuid.uuid4().hex, 0
        with open(f"{folder}/{name}", "wb") as out:
            for batch in batches:
                flat = np.asarray(batch["vector"].flatten())
                size = np.asarray(pc.list_value_length(batch["vector"])).astype(np.int64)
                begin = np.cumsum(size) - size
                for d in np.unique(size).tolist():
                    mine = np.flatnonzero(size == d)
                    vectors = unit(flat[begin[mine][:, None] + np.arange(d)])
                    entered = cells(vectors, tables, neighbours, scale).reshape(len(mine), width)
                    out.write(np.concatenate([vectors.view(np.uint64), entered], axis=1).tobytes())
                    at = done + np.arange(len(mine)) * (d + width)
                    done += len(mine) * (d + width)
                    which = np.repeat(mine, width)
                    take = pa.array(which)
                    yield pa.RecordBatch.from_arrays(
                        [batch["node"].take(take), batch["copies"].take(take), pa.array(entered.ravel().view(np.int64)), pa.array(size[which]),
                         pa.array([name] * len(which)), pa.array(np.repeat(at, width)), batch["place"].take(take)],
                        names=["node", "copies", "cell", "size", "file", "at", "place"])

    path = f"file://{folder}/members"
    placed = nodes.select("node", "copies", "vector", F.xxhash64("label").alias("place"))
    placed.mapInArrow(describe, "node long, copies long, cell long, size long, file string, at long, place long").write.parquet(path)
    key = ["place", "size", "cell"]
    members = spark.read.parquet(path)
    crowds = members.groupBy(*key).agg(F.count("*").alias("count")).where("count > 1")
    # A cell's members fall into parts; every two parts are compared by one task.
    members = members.join(crowds, key).withColumn("parts", F.ceil(F.col("count") / BLOCK).cast("long"))
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
    blocks = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        *key, "node", "copies", "file", "at", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(group: pa.Table) -> pa.Table:
        cell, d = np.int64(group["cell"][0].as_py()).view(np.uint64), group["size"][0].as_py()
        stored = {f: np.memmap(f"{folder}/{f}", dtype=np.uint64, mode="r") for f in group["file"].unique().to_pylist()}
        data = np.stack([stored[f][a:a + d + width] for f, a in zip(group["file"].to_pylist(), group["at"].to_pylist())])
        vectors, entered = data[:, :d].view(np.float64), data[:, d:].reshape(len(data), tables, neighbours + 1)
        node, copies, part = (np.asarray(group[c]) for c in ("node", "copies", "part"))
        near = vectors @ vectors.T >= least_cosine
        np.fill_diagonal(near, False)
        if group["low"][0] != group["high"][0]:
            near &= part[:, None] != part[None, :]  # the rest is compared in a block of its own
        a, b = np.nonzero(np.triu(near))
        # Pairs are judged in portions, which bounds the arrays.
        links = np.zeros(len(node), np.int64)
        for i in range(0, len(a), 50_000):
            x, y = a[i:i + 50_000], b[i:i + 50_000]
            first = _first_meeting(entered[x], entered[y], cell)
            np.add.at(links, x[first], copies[y[first]])
            np.add.at(links, y[first], copies[x[first]])
        # Every node points at its cluster's smallest here.
        toward, before = node.copy(), None
        while before is None or (toward != before).any():
            before = toward.copy()
            np.minimum.at(toward, a, before[b])
            np.minimum.at(toward, b, before[a])
        keep = near.any(axis=1)
        return pa.table({"node": node[keep], "links": links[keep], "toward": toward[keep]})

    found = blocks.groupBy(*key, "low", "high").applyInArrow(compare, "node long, links long, toward long")
    found = found.groupBy("node", "toward").agg(F.sum("links").alias("links")).checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("toward").alias("b")))
    whole = (rows.where("sound").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
             .join(links, "node", "left").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    smallest = whole.groupBy("component").agg(F.min("id").alias("smallest"))
    known = whole.join(smallest, "component").select("node", "smallest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("id", "node").join(known, "node", "left")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      F.coalesce("smallest", "id").alias("component_id"), F.coalesce(F.coalesce("smallest", "id") == F.col("id"), F.lit(True)).alias("kept"))
