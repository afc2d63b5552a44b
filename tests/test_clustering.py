"""The round-based Spark clustering against the one-merge-per-step definition."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import clustering

from brute import sequential_tree

# Distances of five made-up companies A..E that give a different tree per linkage.
EXAMPLE = {
    ("A", "B"): 0.10, ("A", "C"): 0.30, ("A", "D"): 0.90, ("A", "E"): 0.85,
    ("B", "C"): 0.95, ("B", "D"): 1.45, ("B", "E"): 1.00,
    ("C", "D"): 0.20, ("C", "E"): 0.50, ("D", "E"): 1.10,
}


def _frame(spark, pairs):
    rows = [(a, b, float(d)) for (a, b), d in pairs.items()]
    return spark.createDataFrame(rows, "company_a string, company_b string, distance double")


def _tree(spark, tmp_path, pairs, linkage):
    return clustering.linkage_tree(_frame(spark, pairs), linkage, store=str(tmp_path / linkage))


def _merges(tree):
    return [
        (r["left_id"], r["right_id"], round(r["height"], 6), r["size"])
        for r in tree.merges.orderBy("step").collect()
    ]


@pytest.mark.parametrize(
    "linkage,last_two,order,k2,cut",
    [
        ("average", [(4, 6, 0.8, 3), (5, 7, 0.908333, 5)], "ABECD", ["AB", "CDE"], ["AB", "CD", "E"]),
        ("complete", [(4, 5, 1.0, 3), (6, 7, 1.45, 5)], "CDEAB", ["ABE", "CD"], ["ABE", "CD"]),
        ("single", [(5, 6, 0.3, 4), (4, 7, 0.5, 5)], "EABCD", ["ABCD", "E"], ["ABCD", "E"]),
    ],
)
def test_example_trees(spark, tmp_path, linkage, last_two, order, k2, cut):
    tree = _tree(spark, tmp_path, EXAMPLE, linkage)
    merges = _merges(tree)
    assert merges[:2] == [(0, 1, 0.1, 2), (2, 3, 0.2, 2)]
    assert merges[2:] == last_two
    positions = {r["Company"]: r["position"] for r in clustering.leaf_order(tree).collect()}
    assert "".join(sorted(positions, key=positions.get)) == order

    def groups(df, col):
        by = {}
        for r in df.collect():
            by.setdefault(r[col], []).append(r["Company"])
        return sorted("".join(sorted(v)) for v in by.values())

    assert groups(clustering.flat_clusters(tree, 2), "cluster") == k2
    assert groups(clustering.height_clusters(tree, 0.7), "color_group") == cut


def _random_pairs(n, seed, levels):
    rng = random.Random(seed)
    names = [f"C{i:03d}" for i in range(n)]
    return {(a, b): rng.choice(levels) for a, b in itertools.combinations(names, 2)}


@pytest.mark.parametrize("linkage", ["average", "complete", "single"])
@pytest.mark.parametrize("seed", [1, 2])
def test_matches_sequential_definition_with_ties(spark, tmp_path, linkage, seed):
    # Few distinct values: many exact ties, as unmeasured pairs (distance 1) give.
    levels = [0.2, 0.5, 0.8, 1.0, 1.0, 1.0, 1.3]
    n = 9
    pairs = _random_pairs(n, seed, levels)
    names = sorted({x for p in pairs for x in p})
    ids = {c: i for i, c in enumerate(names)}
    dist = {(ids[a], ids[b]): d for (a, b), d in pairs.items()}
    want = [(l, r, round(h, 9), s) for l, r, h, s in sequential_tree(n, dist, linkage)]
    tree = _tree(spark, tmp_path, pairs, linkage)
    got = [(r["left_id"], r["right_id"], round(r["height"], 9), r["size"]) for r in tree.merges.orderBy("step").collect()]
    assert got == want


def test_matches_sequential_definition_without_ties(spark, tmp_path):
    rng = random.Random(7)
    n = 9
    names = [f"X{i:02d}" for i in range(n)]
    pairs = {(a, b): rng.random() * 2 for a, b in itertools.combinations(names, 2)}
    dist = {(i, j): pairs[(names[i], names[j])] for i, j in itertools.combinations(range(n), 2)}
    for linkage in ("average", "complete", "single"):
        want = [(l, r, round(h, 9), s) for l, r, h, s in sequential_tree(n, dist, linkage)]
        tree = _tree(spark, tmp_path, pairs, linkage)
        got = [(r["left_id"], r["right_id"], round(r["height"], 9), r["size"])
               for r in tree.merges.orderBy("step").collect()]
        assert got == want, linkage


def test_cuts_are_contiguous_in_leaf_order(spark, tmp_path):
    pairs = _random_pairs(11, 3, [0.3, 0.6, 1.0, 1.0])
    tree = _tree(spark, tmp_path, pairs, "average")
    pos = {r["Company"]: r["position"] for r in clustering.leaf_order(tree).collect()}
    assert sorted(pos.values()) == list(range(11))
    ladder = clustering.cluster_ladder(tree).collect()
    for k in range(2, 11):
        labels = {r["Company"]: r["cluster"] for r in ladder if r["k"] == k}
        assert len(set(labels.values())) == k
        for c in set(labels.values()):
            spots = sorted(pos[x] for x, v in labels.items() if v == c)
            assert spots == list(range(spots[0], spots[0] + len(spots)))


def test_rejects_bad_input(spark, tmp_path):
    with pytest.raises(ValueError):
        clustering.check_linkage("ward")
    one = _frame(spark, {("A", "B"): 0.5}).filter("false")
    with pytest.raises(ValueError):
        clustering.linkage_tree(one, "average", store=str(tmp_path / "empty"))
    tree = _tree(spark, tmp_path, EXAMPLE, "average")
    with pytest.raises(ValueError):
        clustering.flat_clusters(tree, 6)


@pytest.mark.parametrize("stopped_in", ["nearest_groups", "merged_edges"])
def test_a_stopped_build_resumes(spark, tmp_path, monkeypatch, stopped_in):
    pairs = _random_pairs(8, 5, [0.2, 0.4, 0.7, 1.0])
    whole = _merges(_tree(spark, tmp_path / "whole", pairs, "average"))
    step, calls = getattr(clustering, stopped_in), []

    def second_fails(*args):
        calls.append(1)
        if len(calls) == 2:
            raise KeyboardInterrupt
        return step(*args)

    monkeypatch.setattr(clustering, stopped_in, second_fails)
    with pytest.raises(KeyboardInterrupt):
        _tree(spark, tmp_path / "part", pairs, "average")
    monkeypatch.undo()
    written = lambda: {f.name: f.stat().st_mtime for f in (tmp_path / "part/average/merges/round=0").iterdir()}
    first = written()
    assert _merges(_tree(spark, tmp_path / "part", pairs, "average")) == whole
    assert written() == first


def test_many_ties_take_few_rounds(spark, tmp_path):
    names = [f"C{i:02d}" for i in range(24)]
    # Two blocks of companies at one distance within, and at another across.
    pairs = {(a, b): 0.5 if (int(a[1:]) < 12) == (int(b[1:]) < 12) else 1.0 for a, b in itertools.combinations(names, 2)}
    tree = _tree(spark, tmp_path, pairs, "average")
    dist = {(int(a[1:]), int(b[1:])): d for (a, b), d in pairs.items()}
    assert _merges(tree) == [(l, r, round(h, 6), s) for l, r, h, s in sequential_tree(24, dist, "average")]
    assert len(list((tmp_path / "average/merges").glob("round=*"))) == 2


def test_trees_that_grow_together_equal_single_ones(spark, tmp_path):
    parts = {7: _random_pairs(6, 1, [0.1, 0.4, 0.9]), 3: _random_pairs(9, 2, [0.2, 0.5]), 5: {("A", "B"): 0.5}}
    table = None
    for year, pairs in parts.items():
        one = _frame(spark, pairs).selectExpr("*", f"{year} as tree")
        table = one if table is None else table.unionByName(one)
    together = clustering.linkage_tree(table, "average", str(tmp_path / "all"))
    for year, pairs in parts.items():
        own = clustering.LinkageTree(together.merges.filter(f"tree = {year}"), together.leaves.filter(f"tree = {year}"))
        assert _merges(own) == _merges(_tree(spark, tmp_path / str(year), pairs, "average"))


def test_one_growing_cluster_takes_few_rounds(spark, tmp_path):
    # Each company is nearest to the cluster of all before it, so only one merge is possible at a time.
    n = 30
    dist = {(i, j): 0.1 + j / 100 for i, j in itertools.combinations(range(n), 2)}
    pairs = {(f"C{i:02d}", f"C{j:02d}"): d for (i, j), d in dist.items()}
    for linkage in ("average", "complete"):
        tree = _tree(spark, tmp_path, pairs, linkage)
        assert _merges(tree) == [(l, r, round(h, 6), s) for l, r, h, s in sequential_tree(n, dist, linkage)]
        assert len(list((tmp_path / linkage / "merges").glob("round=*"))) <= 2


@pytest.mark.parametrize("linkage", ["average", "complete", "single"])
def test_parts_smaller_than_the_tree_give_the_same_merges(spark, tmp_path, monkeypatch, linkage):
    monkeypatch.setattr(clustering, "PART", 5)
    n = 13
    rng = random.Random(3)
    # Most companies are close to the first ones, and many distances tie.
    dist = {(i, j): round(0.2 + j / 20 + rng.choice([0, 0, 0.1]), 2) for i, j in itertools.combinations(range(n), 2)}
    tree = _tree(spark, tmp_path, {(f"C{i:02d}", f"C{j:02d}"): d for (i, j), d in dist.items()}, linkage)
    assert _merges(tree) == [(l, r, round(h, 6), s) for l, r, h, s in sequential_tree(n, dist, linkage)]


@pytest.mark.parametrize("linkage", ["average", "complete"])
def test_a_tree_that_fits_in_one_part_is_merged_in_one_round(spark, tmp_path, linkage):
    pairs = _random_pairs(40, 6, [i / 50 for i in range(10, 60)])
    dist = {(int(a[1:]), int(b[1:])): d for (a, b), d in pairs.items()}
    tree = _tree(spark, tmp_path, pairs, linkage)
    assert _merges(tree) == [(l, r, round(h, 6), s) for l, r, h, s in sequential_tree(40, dist, linkage)]
    # The first round holds the distances.
    assert len({f.name for f in (tmp_path / linkage).glob("*/round=*")}) == 2


def test_parts_are_merged_in_tasks_of_their_own(spark):
    """Spark would else join small parts into one task, which then merges one part after another."""
    rows = [(0, a, b, (0.1 if a // 4 == b // 4 else 0.9) + b / 100, 1.0) for a, b in itertools.combinations(range(16), 2)]
    merges = clustering.part_merges(spark.createDataFrame(rows, clustering.EDGE), "average", 4)
    assert merges.count() == 12
    assert merges.select(F.spark_partition_id()).distinct().count() > 1


@pytest.mark.parametrize("linkage", ["average", "complete"])
def test_each_part_of_a_large_tree_is_merged_in_one_round(spark, tmp_path, monkeypatch, linkage):
    monkeypatch.setattr(clustering, "PART", 16)
    # Two halves of 16 companies each; in a half, pairs join to fours, those to eights.
    dist = {(i, j): (i ^ j).bit_length() / 10 if i // 16 == j // 16 else 1.0 for i, j in itertools.combinations(range(32), 2)}
    tree = _tree(spark, tmp_path, {(f"C{i:02d}", f"C{j:02d}"): d for (i, j), d in dist.items()}, linkage)
    assert _merges(tree) == [(l, r, round(h, 6), s) for l, r, h, s in sequential_tree(32, dist, linkage)]
    # The first round holds the distances, the second merges the halves, the third joins them.
    assert len({f.name for f in (tmp_path / linkage).glob("*/round=*")}) == 3
