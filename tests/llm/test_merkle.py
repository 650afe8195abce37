"""The manifest against a plain construction of the same trees, on rows made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from docrecon.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string, position string"


def h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def plain_leaf(row):
    values = [row[name] for name in merkle.FIELDS]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves):
    """The top of a tree, and the siblings of each leaf from below."""
    proofs, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for proof, place in zip(proofs, at):
            proof += level[place ^ 1:(place ^ 1) + 1]
        level, at = [h(*level[i:i + 2]) for i in range(0, len(level), 2)], [place // 2 for place in at]
    return level[0], proofs


def some_rows(langs):
    rows = [(i * 7 % 1009, f"text é {i}" if i % 11 else None, lang, f"s{i % 3}" if i % 5 else "", i if i % 4 else None, "x", "y")
            for i, lang in enumerate(langs)]
    return [dict(zip(["doc_id", "text", "lang", "source", "n_chars"], r)) for r in rows], rows


@pytest.mark.parametrize("levels", [8, 1])
def test_manifest_equals_the_plain_construction(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    langs = ["en"] * (300 if levels == 8 else 21) + [None] * 5 + ["é"] * 2 + ["z"]
    plain, rows = some_rows(langs)
    trees = {}
    for row in sorted(plain, key=lambda r: r["doc_id"]):
        trees.setdefault(row["lang"], []).append((row["doc_id"], plain_leaf(row)))
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    built = [plain_tree([leaf for _, leaf in trees[lang]]) for lang in order]
    root, last = plain_tree([top for top, _ in built])
    want = {doc: (leaf, top, root, h(*proof, *above)) for lang, (top, proofs), above in zip(order, built, last)
            for (doc, leaf), proof in zip(trees[lang], proofs)}

    proofs = merkle.manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
    leaf, position, siblings = F.col("leaf"), F.col("position"), F.col("siblings")
    found = proofs.select("*", merkle.proof_digest(siblings).alias("proof"), merkle.fold(leaf, position, siblings).alias("folded"),
                          merkle.fold(F.lit("0" * 64), position, siblings).alias("other")).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof) for r in found} == want and len(found) == len(rows)
    assert all(r.folded == root != r.other for r in found)


def test_odd_tables(spark):
    _, rows = some_rows(["en"])
    one = spark.createDataFrame(rows, SCHEMA)
    assert merkle.manifest(one.limit(0)).count() == 0
    alone = merkle.manifest(one).first()
    assert alone.leaf == alone.subroot == alone.root and alone.siblings == []
    repeated = merkle.manifest(one.union(one).union(one.withColumn("doc_id", F.lit(None).cast("long")))).collect()
    assert len(repeated) == 3 and len({r.position for r in repeated}) == 3 and len({r.root for r in repeated}) == 1
