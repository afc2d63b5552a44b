"""Agglomerative clustering of companies on correlation distance, as Spark jobs.

The result must equal the textbook procedure: start from one cluster per
company, repeatedly merge the two closest clusters (distances compared after
rounding to 12 decimals, ties to the smallest pair of cluster ids, a cluster's
id being its smallest leaf id), and record each merge. One merge per job would
take N - 1 jobs, so many are made at once.

**Average and complete linkage** go in rounds. Merging two clusters brings no
third one closer than the nearer of the two was, so a round may merge

* every group of clusters that all are each other's nearest, at one distance, and
* every pair that is first in order among all nearest pairs of both clusters.

Where one big cluster takes in the others one by one, few merges are possible at
once. Then the clusters are dealt to parts of at most ``PART``, close ones
together, and each task merges on in its part for as long as no cluster outside
is nearer. That takes N / PART such rounds or fewer instead of N.

A tree of more than ``BAND`` companies keeps each cluster's distances to all
leaves as one row. A task that holds the whole rows of its part knows exactly how
near every cluster outside is, so it makes many merges before it has to stop, and
only the rows of merged clusters are written anew. Up to ``PART`` companies are one
part, which is merged in one round.

**Single linkage** follows the minimum spanning tree. The longest edge of any
cycle is not in it, so each task keeps only a spanning forest of the edges it
reads. Where edges of that tree tie, their order depends on edges outside it,
and rounds are made instead.

Several trees can grow in the same rounds: every table has a ``tree`` column.
A tree of N companies rests on N * N / 2 distances. These stay spread over the
tasks; tables of N rows are their square root and may be broadcast, or numbered
in one task for each tree.

Every merge joins two neighbouring stretches of the leaf order at one border.
Undoing merges cuts the order at their borders, so any cut is a range lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpanel.functions.numeric import round_for_compare
from marketpanel.operators.ordering import with_position
from marketpanel.session import delete_folder, fresh_work_path, is_complete

LINKAGES = ("average", "complete", "single")
COMPARE_DECIMALS = 12
# A task holds the distances of so many clusters as a matrix.
PART = 1024
# The distances of so many companies are packed into rows together.
BAND = 32

EDGE = "tree int, a long, b long, distance double, weight double"
MERGE = "tree int, a long, b long, height double"
# Merges that a task makes one after another: their turn, and the cluster that b is in after the last.
ORDERED_MERGE = f"{MERGE}, turn int, into long"
# A merge; or, without a turn, a cluster ``a``, the nearest one ``b`` and, if new, the distances of ``a`` to all leaves.
ROW = f"{ORDERED_MERGE}, distances binary"
NODE = "tree int, step int, left_id long, right_id long, height double, size long, start long, border long, n long"


def check_linkage(linkage: str) -> str:
    """Accept average, complete or single linkage.

    Ward linkage needs Euclidean input and is undefined on a precomputed
    correlation distance, so it is rejected like any other unknown method.
    """
    if linkage not in LINKAGES:
        raise ValueError(f"linkage must be one of {', '.join(LINKAGES)}; got {linkage!r}")
    return linkage


# ---------------------------------------------------------------- rounds


def nearest_groups(edges: DataFrame) -> DataFrame:
    """For each cluster: its nearest distance, the first edge at it, and a mark of all clusters there.

    Clusters that are each other's nearest, and nobody else's, have the same
    ``mark`` and ``n``.
    """
    rounded = edges.select("tree", "a", "b", round_for_compare(F.col("distance"), COMPARE_DECIMALS).alias("height"))
    ends = rounded.select("tree", "height", F.explode(F.array("a", "b")).alias("cluster"))
    # One row for each cluster.
    nearest = F.broadcast(ends.groupBy("tree", "cluster").agg(F.min("height").alias("nearest")))
    of = lambda side: nearest.withColumnsRenamed({"cluster": side, "nearest": f"nearest_{side}"})
    near = rounded.join(of("a"), ["tree", "a"]).join(of("b"), ["tree", "b"])
    sides = [F.struct(F.col(c).alias("cluster"), F.col(o).alias("other"), F.col(f"nearest_{c}").alias("nearest")) for c, o in ("ab", "ba")]
    ties = near.select("tree", "height", F.struct("a", "b").alias("edge"), F.explode(F.array(*sides)).alias("s")).filter("height = s.nearest")
    mark = F.sum(F.xxhash64("s.other").cast("decimal(38,0)")) + F.xxhash64("cluster").cast("decimal(38,0)")
    return ties.groupBy("tree", F.col("s.cluster").alias("cluster"), "height").agg(
        F.min("edge").alias("edge"), (F.count(F.lit(1)) + 1).alias("n"), mark.alias("mark")
    )


def round_merges(groups: DataFrame, linkage: str) -> DataFrame:
    """The merges that can be made at once: cluster ``b`` goes into ``a``."""
    whole = groups.groupBy("tree", "height", "mark", "n").agg(F.min("cluster").alias("a"), F.count(F.lit(1)).alias("members"))
    whole = whole.filter("members = n")
    if linkage == "single":
        # Merged clusters can come to tie with others, so only lone pairs are safe, and the closest pair of all.
        whole = whole.filter("n = 2")
        first = groups.groupBy("tree").agg(F.min(F.struct("height", "edge")).alias("first")).select("tree", "first.*")
    else:
        first = groups.groupBy("tree", "height", "edge").agg(F.count(F.lit(1)).alias("ends")).filter("ends = 2")
    members = groups.join(whole.drop("members"), ["tree", "height", "mark", "n"]).filter("cluster != a")
    return members.select("tree", "a", F.col("cluster").alias("b"), "height").union(first.select("tree", "edge.a", "edge.b", "height")).distinct()


def merged_edges(edges: DataFrame, merges: DataFrame, linkage: str) -> DataFrame:
    """Distances between the clusters that a round leaves."""
    into = lambda side: F.broadcast(merges.select("tree", F.col("b").alias(side), F.coalesce("into", "a").alias(f"into_{side}")))
    moved = edges.join(into("a"), ["tree", "a"], "left").join(into("b"), ["tree", "b"], "left")
    moved = moved.select("tree", F.coalesce("into_a", "a").alias("x"), F.coalesce("into_b", "b").alias("y"), "distance", "weight").filter("x != y")
    distance = {
        "average": F.sum(F.col("distance") * F.col("weight")) / F.sum("weight"),
        "complete": F.max("distance"),
        "single": F.min("distance"),
    }[linkage]
    pair = F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    return moved.groupBy("tree", *pair).agg(distance.alias("distance"), F.sum("weight").alias("weight"))


def run_rounds(spark: SparkSession, store: str, linkage: str) -> DataFrame:
    """Merge until each tree has one cluster left; starts from the last stored round.

    Every round stores its merges, then the distances of the next one. A round
    that would merge less than a quarter of the clusters is made in parts.
    """
    read = lambda name, schema, r: spark.read.schema(schema).parquet(f"{store}/{name}/round={r}")
    done = 0
    while is_complete(spark, f"{store}/merges/round={done}"):
        done += 1
    if done and not is_complete(spark, f"{store}/edges/round={done}"):
        done -= 1
    edges = read("edges", EDGE, done)
    while not edges.isEmpty():
        if not is_complete(spark, f"{store}/merges/round={done}"):
            scratch = fresh_work_path(spark, "nearest")
            nearest_groups(edges).write.parquet(f"{scratch}/groups")
            groups = spark.read.parquet(f"{scratch}/groups")
            round_merges(groups, linkage).write.parquet(f"{scratch}/merges")
            merges = spark.read.parquet(f"{scratch}/merges")
            if merges.count() * 4 < groups.count():
                part_merges(edges, linkage, PART).write.parquet(f"{scratch}/part_merges")
                in_parts = spark.read.parquet(f"{scratch}/part_merges")
                # Single linkage merges nothing in parts while more clusters tie than a part holds.
                merges = merges if in_parts.isEmpty() else in_parts
            merges.write.mode("overwrite").parquet(f"{store}/merges/round={done}")
            delete_folder(spark, scratch)
        merged_edges(edges, read("merges", ORDERED_MERGE, done), linkage).write.mode("overwrite").parquet(f"{store}/edges/round={done + 1}")
        done += 1
        edges = read("edges", EDGE, done)
    return spark.read.schema(f"{ORDERED_MERGE}, round int").parquet(f"{store}/merges")


# ---------------------------------------------------------------- spanning tree


def find_root(into: dict, x: tuple[int, int]) -> tuple[int, int]:
    while into.get(x, x) != x:
        into[x] = into.get(into[x], into[x])
        x = into[x]
    return x


def spanning_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edges of a task that close no cycle with shorter ones."""
    kept = None
    for batch in batches:
        edges = batch.to_pandas()
        edges = (edges if kept is None else pd.concat([kept, edges])).sort_values(["height", "a", "b"])
        into: dict = {}
        chosen = []
        for tree, a, b in zip(edges["tree"], edges["a"], edges["b"]):
            x, y = find_root(into, (tree, a)), find_root(into, (tree, b))
            into[x] = y
            chosen.append(x != y)
        kept = edges[chosen]
    if kept is not None:
        yield pa.RecordBatch.from_pandas(kept, preserve_index=False)


def spanning_tree(edges: DataFrame) -> DataFrame:
    """The N - 1 edges of each tree's minimum spanning tree, as merges of one round."""
    found = edges.select("tree", "a", "b", round_for_compare(F.col("distance"), COMPARE_DECIMALS).alias("height"))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while parts:
        # Forests of 16 tasks are joined in one, until a single one holds them all.
        found = found.mapInArrow(spanning_forest, MERGE).repartition(-(-parts // 16), F.xxhash64("a", "b"))
        parts = -(-parts // 16) if parts > 16 else 0
    return found.coalesce(1).mapInArrow(spanning_forest, MERGE).withColumn("round", F.lit(0))


# ---------------------------------------------------------------- parts


def dealt_to_parts(size: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Join one tree's clusters along its spanning tree, shortest edges first, to parts of at most ``size``."""

    def deal(edges: pd.DataFrame) -> pd.DataFrame:
        into: dict = {}
        members: dict = {}
        edges = edges.sort_values(["height", "a", "b"])
        for a, b in zip(edges["a"], edges["b"]):
            x, y = find_root(into, (0, a)), find_root(into, (0, b))
            together = members.get(x, 1) + members.get(y, 1)
            if together <= size:
                into[x] = y
                members[y] = together
        clusters = np.unique(edges[["a", "b"]])
        return pd.DataFrame({"tree": edges["tree"].iloc[0], "cluster": clusters, "part": [find_root(into, (0, c))[1] for c in clusters]})

    return deal


def merged_in_part(linkage: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Merge the clusters of one part for as long as none outside can come between.

    Rows without a weight give the nearest cluster outside, ``b``, for each
    cluster ``a`` that has one.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        inside, outside = rows[rows["weight"].notna()], rows[rows["weight"].isna()]
        ids = np.unique(inside[["a", "b"]])
        n = len(ids)
        a, b = np.searchsorted(ids, inside["a"]), np.searchsorted(ids, inside["b"])
        distance, weight = np.full((n, n), np.inf), np.ones((n, n))
        distance[a, b] = distance[b, a] = inside["distance"]
        weight[a, b] = weight[b, a] = inside["weight"]
        # No distance to a cluster outside ever falls below the nearest one now.
        near, other = np.full(n, np.inf), np.full(n, -1)
        if n:
            a = np.searchsorted(ids, outside["a"])
            near[a], other[a] = outside["distance"], outside["b"]
        # Each pair once, so that the first smallest value is the first pair in order.
        height = np.where(np.triu(np.ones((n, n), bool), 1), np.round(distance, COMPARE_DECIMALS), np.inf)

        # The first smallest height of each row and its place, so that a merge reads only the rows it changes.
        first = height.argmin(axis=1) if n else np.empty(0, int)
        low = height[np.arange(n), first]

        def rescan(changed: np.ndarray) -> None:
            first[changed] = height[changed].argmin(axis=1)
            low[changed] = height[changed, first[changed]]

        def leave(c: int) -> None:
            distance[c], distance[:, c], height[c], height[:, c], near[c], low[c] = [np.inf] * 6
            rescan(np.flatnonzero(first[:c] == c))

        made = []
        while n:
            a = int(low.argmin())
            b, h = int(first[a]), low[a]
            if h == np.inf or linkage == "single" and h >= near.min():
                break
            stopped = [c for c in (a, b) if (near[c], *sorted((ids[c], other[c]))) < (h, ids[a], ids[b])]
            for c in stopped:
                # It merges with a cluster outside first, so from here on it is one of those.
                to_c = np.round(distance[c], COMPARE_DECIMALS)
                nearer = (to_c < near) | (to_c == near) & (to_c < np.inf) & (ids[c] < other)
                near[nearer], other[nearer] = to_c[nearer], ids[c]
                leave(c)
            if stopped:
                continue
            made.append((ids[a], ids[b], h))
            if linkage == "average":
                both = weight[a] + weight[b]
                joined = (distance[a] * weight[a] + distance[b] * weight[b]) / both
                weight[a] = weight[:, a] = both
            else:
                joined = (np.maximum if linkage == "complete" else np.minimum)(distance[a], distance[b])
            bound = (max if linkage == "complete" else min)((near[a], other[a]), (near[b], other[b]))
            leave(b)
            joined[[a, b]] = np.inf
            distance[a] = distance[:, a] = joined
            near[a], other[a] = bound
            rounded = np.round(joined, COMPARE_DECIMALS)
            height[a, a + 1 :], height[:a, a] = rounded[a + 1 :], rounded[:a]
            nearer = (rounded[:a] <= low[:a]) & (rounded[:a] < np.inf)
            rescan(np.append(np.flatnonzero((first[:a] == a) | nearer), a))
        into: dict = {}
        for a, b, _ in reversed(made):
            into[b] = into.get(a, a)
        merges = [(rows["tree"].iloc[0], a, b, h, turn, into[b]) for turn, (a, b, h) in enumerate(made)]
        return pd.DataFrame(merges, columns=[c.split()[0] for c in ORDERED_MERGE.split(", ")])

    return merge


def part_merges(edges: DataFrame, linkage: str, size: int) -> DataFrame:
    """The merges that tasks can make by themselves, each in a part of at most ``size`` clusters."""
    # One row for each cluster.
    parts = F.broadcast(spanning_tree(edges).groupBy("tree").applyInPandas(dealt_to_parts(size), "tree int, cluster long, part long"))
    of = lambda side: parts.withColumnsRenamed({"cluster": side, "part": f"part_{side}"})
    placed = edges.join(of("a"), ["tree", "a"]).join(of("b"), ["tree", "b"])
    inside = placed.filter("part_a = part_b").select("tree", F.col("part_a").alias("part"), "a", "b", "distance", "weight")
    sides = [F.struct(F.col(f"part_{c}").alias("part"), F.col(c).alias("a"), F.col(o).alias("b")) for c, o in ("ab", "ba")]
    across = placed.filter("part_a != part_b").select("tree", round_for_compare(F.col("distance"), COMPARE_DECIMALS).alias("distance"), F.inline(F.array(*sides)))
    nearest = across.groupBy("tree", "part", "a").agg(F.min(F.struct("distance", "b")).alias("near"))
    outside = nearest.select("tree", "part", "a", "near.b", "near.distance", F.lit(None).cast("double").alias("weight"))
    # A part is long work on few bytes: with a fixed number of tasks, Spark doesn't join several parts into one.
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = inside.union(outside).repartition(tasks, "tree", "part")
    return dealt.groupBy("tree", "part").applyInPandas(merged_in_part(linkage), ORDERED_MERGE)


# ---------------------------------------------------------------- large trees


def packed_rows(leaves: dict[int, int]) -> Callable[[tuple, pa.Table], pa.Table]:
    """One row of distances for each leaf ``a`` of a band; ``leaves`` has the size of each tree."""

    def pack(key: tuple, edges: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        ids, place = np.unique(edges["a"].to_numpy(), return_inverse=True)
        distance = np.full((len(ids), leaves[tree]), np.inf)
        distance[place, edges["b"].to_numpy()] = edges["distance"].to_numpy()
        return row_table(tree, ids, distance, np.arange(leaves[tree]), distance)

    return pack


def row_table(tree: int, ids: np.ndarray, distance: np.ndarray, clusters: np.ndarray, packed: Sequence[np.ndarray | None], merges: Sequence[tuple] = ()) -> pa.Table:
    """``merges``, then the clusters ``ids`` with the nearest of ``clusters`` and their packed distances to all leaves."""
    height = np.round(distance, COMPARE_DECIMALS)
    first = height.argmin(axis=1)
    rows = [(tree, int(a), int(clusters[f]), float(h[f]), None, None, None if p is None else p.tobytes()) for a, f, h, p in zip(ids, first, height, packed)]
    made = [(tree, *map(int, (a, b)), float(h), turn, int(into), None) for turn, (a, b, h, into) in enumerate(merges)]
    types = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    fields = [c.split() for c in ROW.split(", ")]
    return pa.table([pa.array(c, types[t]) for c, (_, t) in zip(zip(*made, *rows), fields)], names=[name for name, _ in fields])


def merge_rows(rows: np.ndarray, distance: np.ndarray, size: np.ndarray, linkage: str) -> list[tuple[int, int, float]]:
    """Merge the clusters at the places ``rows`` for as long as none outside can come between.

    ``distance`` has their distances to all clusters and is changed in place, as is ``size``.
    Distances only grow by merging, so a cluster whose nearest one has merged is looked up
    again only when its old distance is the smallest left.
    """
    height = np.round(distance, COMPARE_DECIMALS)
    first = height.argmin(axis=1)
    low = height[np.arange(len(rows)), first]
    known = np.ones(len(rows), bool)
    inside = np.full(len(size), -1)
    inside[rows] = np.arange(len(rows))
    made = []
    while (h := low.min()) < np.inf:
        tied = np.flatnonzero(low == h)
        old = tied[~known[tied]]
        if len(old):
            first[old] = height[old].argmin(axis=1)
            low[old] = height[old, first[old]]
            known[old] = True
            continue
        pairs = np.minimum(rows[tied], first[tied]), np.maximum(rows[tied], first[tied])
        k = np.lexsort(pairs[::-1])[0]
        a, b = pairs[0][k], pairs[1][k]
        i, j = inside[a], inside[b]
        if min(i, j) < 0:
            # It merges with a cluster outside first, so from here on it is one of those.
            low[tied[k]] = np.inf
            inside[rows[tied[k]]] = -1
            continue
        made.append((a, b, h))
        if linkage == "average":
            joined = (distance[i] * size[a] + distance[j] * size[b]) / (size[a] + size[b])
        else:
            joined = np.maximum(distance[i], distance[j])
        joined[[a, b]] = np.inf
        size[a] += size[b]
        rounded = np.round(joined, COMPARE_DECIMALS)
        for matrix, row in (distance, joined), (height, rounded):
            matrix[i] = row
            matrix[:, a] = row[rows]
            matrix[:, b] = np.inf
        inside[b] = -1
        low[i], low[j] = h, np.inf
        known[(first == a) | (first == b)] = False
        known[i] = False
        to_a = rounded[rows]
        nearer = known & (low < np.inf) & ((to_a < low) | (to_a == low) & (a < first))
        low[nearer], first[nearer] = to_a[nearer], a
    return made


def merged_rows(linkage: str, labels: dict[int, np.ndarray]) -> Callable[[tuple, pa.Table], pa.Table]:
    """Merge one part's clusters; ``labels`` has the present cluster of each leaf, for each tree."""

    def merge(key: tuple, part: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        part = part.sort_by("a")
        ids = part["a"].to_numpy()
        to_leaves = np.stack([np.frombuffer(d.as_buffer()) for d in part["distances"]])
        clusters, place, size = np.unique(labels[tree], return_inverse=True, return_counts=True)
        starts = np.cumsum(size) - size
        join = np.add if linkage == "average" else np.maximum
        distance = join.reduceat(to_leaves[:, np.argsort(place, kind="stable")], starts, axis=1)
        if linkage == "average":
            distance /= size
        rows = np.searchsorted(clusters, ids)
        made = merge_rows(rows, distance, size.astype(float), linkage)
        into = {}
        for a, b, _ in reversed(made):
            into[b] = into.get(a, a)
        members: dict = {}
        for i, row in enumerate(rows):
            members.setdefault(into.get(row, row), []).append(i)
        left = np.flatnonzero([row not in into for row in rows])
        packed = []
        for of in (members[rows[i]] for i in left):
            if len(of) == 1:
                packed.append(None)
            elif linkage == "average":
                packed.append(np.average(to_leaves[of], axis=0, weights=size[rows[of]]))
            else:
                packed.append(to_leaves[of].max(axis=0))
        return row_table(tree, ids[left], distance[left], clusters, packed, [(clusters[a], clusters[b], h, clusters[into[b]]) for a, b, h in made])

    return merge


def nearest_parts(first: np.ndarray, height: np.ndarray, size: int) -> np.ndarray:
    """Deal clusters to parts of at most ``size``: each with its nearest one, closest pairs first.

    ``first`` has the place of each one's nearest. Groups are then put together in order of their closest pair.
    """
    into: dict = {}
    members: dict = {}
    for i in np.argsort(height, kind="stable"):
        x, y = find_root(into, (0, i)), find_root(into, (0, first[i]))
        together = members.get(x, 1) + members.get(y, 1)
        if x != y and together <= size:
            into[x] = y
            members[y] = together
    groups, group, n = np.unique([find_root(into, (0, i))[1] for i in range(len(first))], return_inverse=True, return_counts=True)
    closest = np.full(len(groups), np.inf)
    np.minimum.at(closest, group, height)
    part, filled, parts = 0, 0, np.zeros(len(groups), int)
    for g in np.argsort(closest, kind="stable"):
        if filled + n[g] > size:
            part, filled = part + 1, 0
        filled += n[g]
        parts[g] = part
    return parts[group]


def run_large_rounds(spark: SparkSession, store: str, linkage: str, leaves: dict[int, int]) -> DataFrame:
    """Merge trees by whole rows of distances until each has one cluster left.

    Each round stores its merges and the rows of merged clusters; a build that was
    stopped goes through the stored rounds first. The driver keeps a few numbers
    for each cluster, and never distances.
    """
    read = lambda: spark.read.schema(f"{ROW}, round int").parquet(f"{store}/rows")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    labels = {tree: np.arange(n) for tree, n in leaves.items()}
    now, done = None, 0
    while now is None or len(now):
        path = f"{store}/rows/round={done}"
        if not is_complete(spark, path):
            if now is None:
                edges = spark.read.schema(EDGE).parquet(f"{store}/edges/round=0")
                sides = [F.struct(F.col(c).alias("a"), F.col(o).alias("b")) for c, o in ("ab", "ba")]
                both = edges.select("tree", "distance", F.inline(F.array(*sides))).withColumn("band", F.floor(F.col("a") / BAND))
                found = both.groupBy("tree", "band").applyInArrow(packed_rows(leaves), ROW)
            else:
                dealt = []
                for tree, of in now.groupby("tree"):
                    first = np.searchsorted(of["a"], labels[tree][of["b"]])
                    dealt.append(of[["tree", "a", "round"]].assign(part=nearest_parts(first, of["height"].to_numpy(), PART)))
                # One row for each cluster.
                parts = F.broadcast(spark.createDataFrame(pd.concat(dealt), "tree int, a long, round int, part int"))
                rows = read().filter("distances is not null").select("tree", "a", "round", "distances").join(parts, ["tree", "a", "round"])
                found = rows.repartition(tasks, "tree", "part").groupBy("tree", "part").applyInArrow(merged_rows(linkage, labels), ROW)
            found.write.mode("overwrite").parquet(path)
        found = spark.read.schema(ROW).parquet(path).withColumn("changed", F.col("distances").isNotNull()).drop("distances").toPandas()
        for tree, merges in found[found["turn"].notna()].groupby("tree"):
            into = np.arange(leaves[tree])
            into[merges["b"]] = merges["into"].astype(int)
            labels[tree] = into[labels[tree]]
        rows = found[found["turn"].isna()].sort_values(["tree", "a"])
        if now is None:
            rows["round"] = 0
        else:
            rows = rows.merge(now[["tree", "a", "round"]], on=["tree", "a"])
            rows.loc[rows["changed"], "round"] = done
        # The last cluster of a tree has no nearest one.
        now = rows.loc[rows["height"] < np.inf, ["tree", "a", "b", "height", "round"]]
        done += 1
    return read().filter("turn is not null").drop("distances")


# ---------------------------------------------------------------- the finished tree


def number_merges(merges: pd.DataFrame) -> pd.DataFrame:
    """Steps, node ids and leaf positions of one tree; a leaf has the step -1.

    A merge is made as soon as it is the first in order of all that are
    possible, so merges follow each other by the last key of their subtree.
    """
    merges = merges.sort_values(["round", "turn", "height", "a", "b"])
    n = len(merges) + 1
    into: dict = {}
    made = {(0, leaf): leaf for leaf in range(n)}
    keys, children = [], []
    for i, (a, b, height) in enumerate(zip(merges["a"], merges["b"], merges["height"])):
        x, y = sorted((find_root(into, (0, a)), find_root(into, (0, b))))
        pair = made[x], made[y]
        keys.append(max([(height, x[1], y[1]), *(keys[c - n] for c in pair if c >= n)]))
        children.append(pair)
        into[y] = x
        made[x] = n + i
    order = sorted(range(n - 1), key=lambda i: (keys[i], i))
    node = list(range(n)) + [0] * (n - 1)
    for step, i in enumerate(order):
        node[n + i] = n + step
    size, sides = [1] * (2 * n - 1), []
    for step, i in enumerate(order):
        sides.append(sorted(node[c] for c in children[i]))
        size[n + step] = sum(size[c] for c in sides[-1])
    start = [0] * (2 * n - 1)
    for step in reversed(range(n - 1)):
        left, right = sides[step]
        start[left] = start[n + step]
        start[right] = start[n + step] + size[left]
    tree = merges["tree"].iloc[0]
    leaves = [(tree, -1, leaf, None, 0.0, 1, start[leaf], None, n) for leaf in range(n)]
    inner = [
        (tree, step, *sides[step], keys[i][0], size[n + step], start[n + step], start[sides[step][1]], n) for step, i in enumerate(order)
    ]
    return pd.DataFrame(leaves + inner, columns=[c.split()[0] for c in NODE.split(", ")]).astype({"right_id": "Int64", "border": "Int64"})


@dataclass(frozen=True)
class LinkageTree:
    """A stored merge tree, or several.

    ``merges``: tree, step, left_id, right_id, height, size, border (the leaf
    position at which its two sides meet) and n (leaves of the tree).
    ``leaves``: tree, Company, leaf, position and n.
    """

    merges: DataFrame
    leaves: DataFrame

    @property
    def n_leaves(self) -> int:
        """Leaves of the smallest tree."""
        return self.leaves.agg(F.min("n")).first()[0]


def load_tree(spark: SparkSession, store: str) -> LinkageTree | None:
    """The tree that ``linkage_tree`` has finished below ``store``, if there is one."""
    if not is_complete(spark, f"{store}/nodes"):
        return None
    nodes = spark.read.schema(NODE).parquet(f"{store}/nodes")
    names = spark.read.parquet(f"{store}/leaves")
    places = nodes.filter("step = -1").select("tree", F.col("left_id").alias("leaf"), F.col("start").alias("position"), "n")
    return LinkageTree(nodes.filter("step >= 0").drop("start"), names.join(places, ["tree", "leaf"]))


def _fingerprint(distances: DataFrame) -> str:
    """A key of the distances' content; rounding keeps it clear of the order in which sums were taken."""
    keys = [c for c in ("tree", "company_a", "company_b") if c in distances.columns]
    row = distances.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*keys, F.round("distance", 9)).cast("decimal(38,0)")).alias("h")
    ).first()
    return f"{row['n']}-{int(row['h'] or 0) & 0xFFFFFFFFFFFFFFFF:016x}"


def own_store(spark: SparkSession, store: str, key: str) -> str:
    """``store`` for the input that came there first, a folder of its own below it for any other."""
    if not is_complete(spark, f"{store}/input"):
        spark.range(1).select(F.lit(key).alias("key")).write.mode("overwrite").parquet(f"{store}/input")
    return store if spark.read.parquet(f"{store}/input").first()["key"] == key else f"{store}/{key}"


def linkage_tree(distances: DataFrame, linkage: str, store: str) -> LinkageTree:
    """Build the full merge tree of the companies in ``distances``, or load it.

    ``distances`` is the condensed table ``(company_a, company_b, distance)``
    with ``company_a < company_b`` and every pair present; with a column
    ``tree`` (int) it holds one such table for each tree. Leaves are the
    companies, ids 0..N-1 in code point order. Step i creates node N + i;
    left_id < right_id are its children, height the linkage distance rounded to
    12 decimals and size the leaves below. Fewer than two companies is an error.

    A finished tree of the same distances and linkage is read from ``store``,
    and a build that was stopped goes on from its last round. ``load_tree``
    finds the tree of the first input there.
    """
    check_linkage(linkage)
    spark = distances.sparkSession
    store = own_store(spark, store, f"{linkage}-{_fingerprint(distances)}")
    if is_complete(spark, f"{store}/nodes"):
        return load_tree(spark, store)
    if not is_complete(spark, f"{store}/edges/round=0") and not is_complete(spark, f"{store}/merges/round=0"):
        d = distances if "tree" in distances.columns else distances.withColumn("tree", F.lit(0))
        names = d.select("tree", F.explode(F.array("company_a", "company_b")).alias("Company")).distinct()
        with_position(names, ["Company"], "leaf", partition_by=["tree"]).write.mode("overwrite").parquet(f"{store}/leaves")
        leaf = lambda side: spark.read.parquet(f"{store}/leaves").select("tree", F.col("Company").alias(f"company_{side}"), F.col("leaf").alias(side))
        edges = d.join(leaf("a"), ["tree", "company_a"]).join(leaf("b"), ["tree", "company_b"])
        edges = edges.select("tree", "a", "b", F.col("distance").cast("double"), F.lit(1.0).alias("weight"))
        edges.write.mode("overwrite").parquet(f"{store}/edges/round=0")
    if spark.read.parquet(f"{store}/leaves").isEmpty():
        raise ValueError("clustering needs at least 2 companies")
    merges = None
    if linkage == "single" and not is_complete(spark, f"{store}/merges/round=0"):
        spanning_tree(spark.read.schema(EDGE).parquet(f"{store}/edges/round=0")).write.mode("overwrite").parquet(f"{store}/spanning_tree")
        merges = spark.read.schema(f"{ORDERED_MERGE}, round int").parquet(f"{store}/spanning_tree")
        if not merges.groupBy("tree", "height").count().filter("count > 1").isEmpty():
            merges = None
    if merges is None:
        leaves = {r["tree"]: r["count"] for r in spark.read.parquet(f"{store}/leaves").groupBy("tree").count().collect()}
        large = linkage != "single" and max(leaves.values()) > min(BAND, PART)
        merges = run_large_rounds(spark, store, linkage, leaves) if large else run_rounds(spark, store, linkage)
    merges.groupBy("tree").applyInPandas(number_merges, NODE).write.mode("overwrite").parquet(f"{store}/nodes")
    return load_tree(spark, store)


# ---------------------------------------------------------------- cuts and orders


def cut_at(tree: LinkageTree, undone: DataFrame) -> DataFrame:
    """Clusters that are left when merges are undone: tree, cut, Company and cluster.

    ``undone`` has tree, cut and border, a row for each merge to undo, and one
    with border 0 for each cut. Clusters are numbered from 0 in code point
    order of their smallest company.
    """
    cut = Window.partitionBy("tree", "cut")
    ends = undone.join(tree.leaves.select("tree", "n").distinct(), "tree")
    ends = ends.select("tree", "cut", "border", F.coalesce(F.lead("border").over(cut.orderBy("border")), "n").alias("end"))
    places = ends.select("tree", "cut", "border", F.explode(F.sequence(F.col("border"), F.col("end") - 1)).alias("position"))
    members = places.join(tree.leaves, ["tree", "position"])
    groups = members.groupBy("tree", "cut", "border").agg(F.min("leaf").alias("first"))
    groups = groups.withColumn("cluster", F.row_number().over(cut.orderBy("first")) - 1)
    return members.join(groups, ["tree", "cut", "border"]).select("tree", "cut", "Company", "cluster")


def cut_into(tree: LinkageTree, ks: Sequence[int]) -> DataFrame:
    """Cut every tree into k clusters, for each k of ``ks``; trees with fewer leaves are left out."""
    wanted = F.explode(F.array(*map(F.lit, ks))).alias("cut")
    whole = tree.leaves.filter("leaf = 0").select("tree", "n", F.lit(0).cast("long").alias("border"), wanted).filter("cut <= n")
    last = tree.merges.select("tree", "n", "step", "border", wanted).filter("cut <= n and step >= n - cut")
    return cut_at(tree, whole.select("tree", "cut", "border").union(last.select("tree", "cut", "border")))


def flat_clusters(tree: LinkageTree, k: int = 5) -> DataFrame:
    """Cut the tree into exactly ``k`` clusters: undo its last k - 1 merges.

    Clusters are numbered from 0 in code point order of their smallest
    Company. ``k`` below 1 or above N is an error.
    """
    if k < 1 or k > tree.n_leaves:
        raise ValueError(f"k must lie in 1..{tree.n_leaves}; got {k}")
    return cut_into(tree, [k]).select("Company", "cluster")


def height_clusters(tree: LinkageTree, ratio: float = 0.7) -> DataFrame:
    """Groups joined below ``ratio`` times the top height (strictly); lone leaves stay alone."""
    top = tree.merges.groupBy("tree").agg((F.max("height") * ratio).alias("cut"))
    high = tree.merges.join(top, "tree").filter("height >= cut").select("tree", "cut", "border")
    return cut_at(tree, top.select("tree", "cut", F.lit(0).cast("long").alias("border")).union(high)).select("Company", F.col("cluster").alias("color_group"))


def leaf_order(tree: LinkageTree) -> DataFrame:
    """Left-to-right position of each company in the tree (left subtree first)."""
    return tree.leaves.select("Company", F.col("position").cast("int").alias("position"))


def cluster_ladder(tree: LinkageTree, ks: Sequence[int] = range(2, 11)) -> DataFrame:
    """Flat cluster labels for every k offered (k <= N), from one pass over the tree."""
    return cut_into(tree, ks).select(F.col("cut").alias("k"), "Company", "cluster")


def clustered_matrix(matrix: DataFrame, order: DataFrame) -> DataFrame:
    """The correlation matrix with each cell's row and column position in leaf order."""
    ra = order.select(F.col("Company").alias("company_a"), F.col("position").alias("row_pos"))
    cb = order.select(F.col("Company").alias("company_b"), F.col("position").alias("col_pos"))
    return matrix.join(ra, "company_a").join(cb, "company_b").select(
        "company_a", "company_b", "correlation", "overlap",
        F.col("row_pos").cast("int").alias("row_pos"), F.col("col_pos").cast("int").alias("col_pos"),
    )


def cluster_correlation_summary(clusters: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per flat cluster: its size, its pairs and their mean (filled) correlation."""
    ca = clusters.select(F.col("Company").alias("company_a"), F.col("cluster").alias("ca"))
    cb = clusters.select(F.col("Company").alias("company_b"), F.col("cluster").alias("cb"))
    inner = matrix.filter(F.col("company_a") < F.col("company_b")).join(ca, "company_a").join(cb, "company_b").filter(
        F.col("ca") == F.col("cb")
    )
    stats = inner.groupBy(F.col("ca").alias("cluster")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg("correlation").alias("mean_correlation")
    )
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).cast("long").alias("companies"))
    return sizes.join(stats, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"), "companies",
        F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "mean_correlation",
    )


def cluster_sector_mix(clusters: DataFrame, sectors: DataFrame) -> DataFrame:
    """Companies per (cluster, sector); a company without a sector counts under null."""
    j = clusters.join(sectors, "Company", "left")
    return j.groupBy(F.col("cluster").cast("int").alias("cluster"), F.col("sector")).agg(
        F.count(F.lit(1)).cast("long").alias("companies")
    )


def cluster_stability(labels: DataFrame) -> DataFrame:
    """How often each pair of companies is in one cluster.

    ``labels`` has year, Company and cluster; cluster numbers mean nothing
    across years. Pairs that no year holds together are left out.
    """
    side = lambda s: labels.select("year", F.col("Company").alias(f"company_{s}"), F.col("cluster").alias(f"cluster_{s}"))
    pairs = side("a").join(side("b"), "year").filter("company_a < company_b")
    together = F.col("cluster_a") == F.col("cluster_b")
    found = pairs.groupBy("company_a", "company_b").agg(
        F.count(F.lit(1)).cast("int").alias("years_measured"),
        F.count_if(together).cast("int").alias("years_together"),
        F.max(F.when(together, F.col("year"))).alias("last_together"),
    )
    share = F.col("years_together") / F.col("years_measured")
    return found.select("company_a", "company_b", "years_measured", "years_together", share.alias("share_together"), "last_together")
