"""Proofs of a manifest against trees built with hashlib, on small made-up rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pointerflow.llm import merkle

SCHEMA = "doc_id long, lang string, text string, path string, count int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(digests):
    found = [digests]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 8]) for i in range(0, len(found[-1]), 8)])
    return found


def expected_proofs(rows):
    """``(doc_id, leaf, subroot, root, siblings)`` of every row."""
    names = sorted({lang for _, lang, *_ in rows}, key=lambda n: (n is not None, (n or "").encode()))
    parts = {n: sorted(((i is not None, i or 0), leaf(i, text), i) for i, lang, text, *_ in rows if lang == n) for n in names}
    trees = {n: levels([d for _, d, _ in parts[n]]) for n in names}
    top = levels([trees[n][-1][0] for n in names])
    found = []
    for at, name in enumerate(names):
        for place, (_, own, doc_id) in enumerate(parts[name]):
            siblings = []
            for tree, p in ((trees[name], place), (top, at)):
                for level in tree[:-1]:
                    siblings += [d for i, d in enumerate(level) if i // 8 == p // 8 and i != p]
                    p //= 8
            found.append((doc_id, own, trees[name][-1][0], top[-1][0], "".join(siblings)))
    return found


def proofs(spark, rows):
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.leaf("doc_id", "text"))
    return merkle.prove(leaves, "lang", ["doc_id"], "leaf")


LANGUAGES = {"many": ["en"] * 530 + ["é"] * 9 + ["z"] * 8 + [None] * 3 + [""] + ["fr"], "one": ["en"] * 65, "run": ["en"] * 8,
             "alone": ["en"], "all alone": ["a", "b", None], "eleven alone": list("abcdefghijk")}


@pytest.mark.parametrize("name", LANGUAGES)
def test_proofs_match_trees_built_by_hand(spark, name):
    rows = [((7 * i) % 1009, lang, None if i % 50 == 3 else f"text {i} é" * (i % 4), "clash", 1)
            for i, lang in enumerate(LANGUAGES[name])]
    if name == "many":
        rows += [rows[5], rows[5], (None, "en", "without an id", None, None), (None, "en", None, None, None)]
    found = proofs(spark, rows).withColumn("top", merkle.fold(F.col("leaf"), F.col("path"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.path)) for r in found) == \
        sorted((str(i), *rest) for i, *rest in expected_proofs(rows))
    assert all(r.top == r.root for r in found)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    changed = proofs(spark, [(i, "en", "text", "", 0) for i in range(20)]) \
        .withColumn("top", merkle.fold(merkle.leaf("doc_id", F.lit("Text")), F.col("path")))
    assert changed.where("top = root").count() == 0


def test_an_empty_table_has_no_proofs(spark):
    assert proofs(spark, []).count() == 0
