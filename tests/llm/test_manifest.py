"""Digest trees against a plain Python tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from requestmart.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fan_out):
    """The top digest, and for each node what stands before and after its ancestors."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + fan_out]) for i in range(0, len(levels[-1]), fan_out)])
    proofs = []
    for i in range(len(nodes)):
        proof = []
        for level in levels[:-1]:
            begin = i - i % fan_out
            proof.append(("".join(level[begin:i]), "".join(level[i + 1:begin + fan_out])))
            i //= fan_out
        proofs.append(proof)
    return levels[-1][0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(4)
    groups = [None, "", "a", "b", "é", "Z", "=", *["hot"] * 9]
    data = [(rng.choice([None, *range(90)]), rng.choice(groups), rng.choice([None, "", "x\ny", "long " * 500]), 1, 2, None) for _ in range(150)]
    data += [data[0]] * 3 + [(7, "alone", "t", 1, 2, None)]
    table = spark.createDataFrame(data, "id long, site string, text string, tree int, i int, proof string")
    return table.withColumn("leaf", manifest.row_digest("id", "site", "text")).repartition(4)


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n")], "a int, b string, c string").select(manifest.row_digest("a", "b", "c")).first()
    assert row[0] == digest("2:12", "-", "3:é\n")


@pytest.mark.parametrize("fan_out", [2, 3, 5])
def test_proofs_equal_a_plain_tree(rows, fan_out):
    out = manifest.add_proofs(rows, "site", "id", "leaf", fan_out)
    assert out.columns == ["id", "site", "text", "tree", "i", "leaf", "subroot", "root", "proof"]
    out = out.withColumn("again", manifest.fold(F.col("leaf"), F.col("proof"))).withColumn("together", manifest.proof_digest(F.col("proof")))
    got = sorted((str(r["site"]), r["leaf"], r["subroot"], r["root"], r["together"], r["again"]) for r in out.collect())

    groups = {}
    for r in rows.collect():
        groups.setdefault(r["site"], []).append(r)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda r: (r["id"] is not None, r["id"] or 0, r["leaf"]))
        trees.append(tree([r["leaf"] for r in groups[name]], fan_out))
    root, upper = tree([top for top, _ in trees], fan_out)
    want = [(str(name), r["leaf"], top, root, digest(*(a + b for a, b in own + above)), root)
            for name, (top, proofs), above in zip(names, trees, upper) for r, own in zip(groups[name], proofs)]
    assert got == sorted(want)


def test_altered_row_doesn_t_lead_to_the_root(rows):
    out = manifest.add_proofs(rows, "site", "id", "leaf")
    folded = manifest.fold(manifest.row_digest("id", "site", F.concat("text", F.lit("!"))), F.col("proof"))
    assert out.where(F.col("text").isNotNull() & (folded == F.col("root"))).count() == 0


def test_empty_table_and_single_row(rows):
    assert manifest.add_proofs(rows.limit(0), "site", "id", "leaf").collect() == []
    only = manifest.add_proofs(rows.where("site = 'alone'"), "site", "id", "leaf").first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == []
