"""Manifests against trees built by hand. All rows are made up for the tests."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from mercato.llm.manifest import folded, record_digest, siblings, with_proofs


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from the leaf upwards."""
    places, found = list(range(len(leaves))), [[] for _ in leaves]
    while len(leaves) > 1:
        for siblings_, place in zip(found, places):
            siblings_ += leaves[place ^ 1:(place ^ 1) + 1]
        leaves, places = [digest(*leaves[i:i + 2]) for i in range(0, len(leaves), 2)], [p // 2 for p in places]
    return leaves[0], found


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_proofs_equal_those_of_a_plain_tree(spark, levels):
    random_ = random.Random(levels)
    groups = [None, "", "a", "é", "z"]
    rows = [(i if i % 9 else None, random_.choices(groups, [1, 2, 9, 70, 3])[0], f"t{i % 80}") for i in range(150)] + [(5, "one", None)]
    df = spark.createDataFrame(rows, "id long, lang string, text string").repartition(4)
    proved = with_proofs(df.withColumn("leaf", record_digest("id", "text")), "leaf", "lang", [F.col("id")], levels)
    proved = proved.withColumns({"again": folded(F.col("leaf"), F.col("proof")), "siblings": siblings(F.col("proof"))}).collect()

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])])

    trees = {}
    for group in sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode())):
        members = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == group)
        trees[group] = ([m[2] for m in members], *tree([m[2] for m in members]))
    root, upper = tree([t[1] for t in trees.values()])
    expected = [(group, x, subroot, root, "".join(below + above))
                for (group, (leaves, subroot, proofs)), above in zip(trees.items(), upper) for x, below in zip(leaves, proofs)]
    assert sorted(map(str, expected)) == sorted(str((r.lang, r.leaf, r.subroot, r.root, r.siblings)) for r in proved)
    assert all(r.again == root for r in proved)


def test_a_changed_row_gives_another_root(spark):
    df = spark.createDataFrame([(i, "x") for i in range(5)], "id long, lang string").withColumn("leaf", record_digest("id"))
    proved = with_proofs(df, "leaf", "lang", [F.col("id")])
    row = proved.where("id = 4").select("root", folded(record_digest(F.lit(7)), F.col("proof")).alias("other")).first()
    assert row.root != row.other


def test_one_row_no_rows_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "x", "old")], "id long, lang string, proof string").withColumn("leaf", record_digest("id"))
    row = with_proofs(df, "leaf", "lang", [F.col("id")]).first()
    assert row.leaf == row.subroot == row.root and row.proof == ""
    assert with_proofs(df.limit(0), "leaf", "lang", [F.col("id")]).count() == 0
