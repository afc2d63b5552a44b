"""The manifest against a tree hashed node by node in plain Python."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import merkle_manifest
from marketpanel.llm.queries import DOCUMENT_COLUMNS, document_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, tree int, position string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes and, for each, what stands left and right of it at every level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                sides = "".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])
                for leaf in below[i]:
                    paths[leaf].append(sides)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [sha(*nodes[run.start:run.stop]) for run in runs]
    return nodes[0], paths


def plain_proofs(rows) -> dict[str, tuple]:
    """Leaf to (subroot, root, siblings joined), for rows in the order of DOCUMENT_COLUMNS."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in own]
        trees.append((leaves, *climb(leaves)))
    root, upper = climb([subroot for _, subroot, _ in trees])
    return {
        leaf: (subroot, root, "".join(a + b for a, b in path + above))
        for (leaves, subroot, paths), above in zip(trees, upper)
        for leaf, path in zip(leaves, paths)
    }


def as_table(spark, rows):
    return spark.createDataFrame([(r[0], r[4], r[2], r[1], r[3], "x", 1, "y") for r in rows], SCHEMA)


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 16, None: 1}, {"b": 17, "é": 300, "a": 4500, None: 2} | {f"s{i}": 1 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rng = random.Random(5)
    rows = []
    for source, n in sizes.items():
        for _ in range(n):
            text = rng.choice([None, "", "Text", "Ünï 12", "x" * 3000])
            rows.append((len(rows), source, rng.choice(["en", None]), rng.choice([None, 7]), text))
    rng.shuffle(rows)
    expected = plain_proofs(rows)
    found = merkle_manifest.prove_rows(merkle_manifest.build_manifest(as_table(spark, rows), DOCUMENT_COLUMNS, row=F.lit("carried")))
    found = found.withColumn("folded", merkle_manifest.fold_path(F.col("leaf"), F.col("path"))).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["subroot"], r["root"], "".join(s["left"] + s["right"] for s in r["path"])) == expected[r["leaf"]]
        assert r["folded"] == r["root"] and r["row"] == "carried"


def test_repeated_rows_and_ids_have_one_root_in_any_order(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "y"), (None, "a", None, None, None), (None, None, None, None, None)]
    roots = set()
    for order in (rows, rows[::-1]):
        proofs = merkle_manifest.prove_rows(merkle_manifest.build_manifest(as_table(spark, order), DOCUMENT_COLUMNS)).collect()
        assert len(proofs) == 5 and {p["leaf"] for p in proofs} == {plain_leaf(r) for r in rows}
        roots |= {p["root"] for p in proofs}
    assert len(roots) == 1
    assert merkle_manifest.prove_rows(merkle_manifest.build_manifest(as_table(spark, []), DOCUMENT_COLUMNS)).count() == 0


def test_only_changed_documents_fail(spark, tmp_path):
    rows = [(i, "a", "en", 1, text) for i, text in enumerate(["Capital", "lower", None, ""] * 20)]
    as_table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    failed = {r["doc_id"] for r in document_manifest(spark, str(tmp_path)).filter("not verified").collect()}
    assert failed == {r[0] for r in rows if r[4] == "Capital" and zlib.crc32(str(r[0]).encode()) % 5 == 0} and failed
