"""A Merkle tree over a dataset: one root that pins every row, and a short proof for each.

Each group of rows (a source) is a tree of its own: its leaves are hashed in
runs of 16, the hashes again in runs of 16, until one is left. The groups' roots,
in order of their names, form a last tree in the same way.

Only every second level is stored, as aligned subtrees of 256 nodes. A proof
needs the siblings at all levels, so the level in between is hashed again from
the stored nodes below it, used for the proofs of its subtree and forgotten.
That halves the levels to keep, and a subtree never holds more than 256 hashes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.ordering import with_position
from marketpanel.session import stored

RUN = 16
SUBTREE = RUN * RUN

NO_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def joined_digest(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def with_upper_levels(subtrees: DataFrame, level: int) -> DataFrame:
    """Hash a subtree's ``digests`` into ``runs``, and these into ``top``.

    ``height`` is the number of levels in the whole tree; above its root
    nothing is hashed, so a tree that is done keeps its root as ``top``.
    """
    run = lambda i: joined_digest(F.slice("digests", i * RUN + 1, RUN))
    runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("digests") - 1) / RUN).cast("int")), run)
    top = F.when(F.col("height") > level + 1, joined_digest(F.col("runs"))).when(F.col("height") > level, F.col("runs")[0])
    return subtrees.withColumn("runs", runs).withColumn("top", top.otherwise(F.col("digests")[0]))


def siblings(digests: str, i: Column) -> Column:
    """What stands left and right of node ``i`` in its run."""
    place = i % RUN
    left = F.array_join(F.slice(digests, i - place + 1, place), "")
    right = F.array_join(F.slice(digests, i + 2, RUN - 1 - place), "")
    return F.struct(left.alias("left"), right.alias("right"))


def store_levels(leaves: DataFrame) -> list[DataFrame]:
    """Store every second level of the trees, from the leaves up, as subtrees.

    ``leaves`` has tree, position (from 0 in each tree), digest and row, which
    is carried along. A tree with one leaf has that leaf as its root.
    """
    sizes = leaves.groupBy(F.col("tree").alias("sized")).agg(F.count(F.lit(1)).alias("n"))
    height = sum((F.col("n") > RUN**k).cast("int") for k in range(15))
    nodes = leaves.join(sizes, F.col("tree").eqNullSafe(F.col("sized"))).withColumn("height", height)
    highest = sizes.agg(F.max(height)).first()[0] or 0
    levels = []
    for level in range(0, max(highest, 1), 2):
        node = F.struct("position", "digest", *(["row"] if level == 0 else []))
        subtree = nodes.groupBy("tree", "height", F.floor(F.col("position") / SUBTREE).alias("subtree"))
        subtrees = subtree.agg(F.array_sort(F.collect_list(node)).alias("nodes")).withColumn("digests", F.col("nodes.digest"))
        levels.append(stored(subtrees, "merkle", f"level_{level}"))
        nodes = with_upper_levels(levels[-1], level).select("tree", "height", F.col("subtree").alias("position"), F.col("top").alias("digest"))
    return levels


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    return with_upper_levels(levels[-1], 2 * len(levels) - 2).select("tree", F.col("top").alias("digest"))


def extend_paths(levels: list[DataFrame], paths: DataFrame) -> DataFrame:
    """Lead the paths of the roots down to the leaves.

    ``paths`` has tree, known (what to carry along) and path: the siblings
    from the tree's root on upwards. Returns tree, known, position, digest,
    row and path for each leaf.
    """
    above = paths.select(F.col("tree").alias("above"), F.lit(0).cast("long").alias("place"), "known", "path")
    for level in reversed(range(0, 2 * len(levels), 2)):
        subtrees = with_upper_levels(levels[level // 2], level)
        same = F.col("tree").eqNullSafe(F.col("above")) & (F.col("subtree") == F.col("place"))
        nodes = subtrees.join(above, same).select("tree", "height", "known", "path", "digests", "runs", F.posexplode("nodes").alias("i", "node"))
        low = F.when(F.col("height") > level, F.array(siblings("digests", F.col("i")))).otherwise(F.array().cast(NO_PATH))
        run = F.floor(F.col("i") / RUN).cast("int")
        high = F.when(F.col("height") > level + 1, F.array(siblings("runs", run))).otherwise(F.array().cast(NO_PATH))
        found = nodes.select("tree", "known", "node.*", F.concat(low, high, "path").alias("path"))
        above = found.withColumnsRenamed({"tree": "above", "position": "place"})
    return found


@dataclass(frozen=True)
class Manifest:
    """Stored levels of the trees of all groups, and of the tree over their roots."""

    groups: list[DataFrame]
    top: list[DataFrame]


def build_manifest(docs: DataFrame, columns: Sequence[str], group: str = "source", order: str = "doc_id", row: Column | None = None) -> Manifest:
    """Hash the ``columns`` of every row of ``docs`` into one tree per ``group``, and these into one root.

    Leaves are ordered by ``order``, nulls first; rows that tie stand in the
    order of their hashes, so equal tables have equal roots. Rows without a
    group form a group of their own, which comes first. Further columns don't
    count, but the proofs carry ``row`` if it is given. An empty table has no
    root and no proofs.
    """
    carried = F.struct(F.col(order).alias("id"), (F.lit(None) if row is None else row).alias("row"))
    leaves = docs.select(F.col(group).alias("tree"), leaf_digest([F.col(c) for c in columns]).alias("digest"), carried.alias("row"))
    groups = store_levels(with_position(leaves, ["row.id", "digest"], partition_by=["tree"]))
    subroots = roots(groups).select(F.col("tree").alias("row"), F.lit(0).alias("tree"), "digest")
    return Manifest(groups, store_levels(with_position(subroots, ["row"])))


def prove_rows(manifest: Manifest) -> DataFrame:
    """The proof of every row: id, row, leaf, subroot, root and path.

    ``path`` lists, from the leaf up to the root, the hashes left and right of
    the row's node in its run, each side joined.
    """
    root = roots(manifest.top).select("tree", F.col("digest").alias("known"), F.array().cast(NO_PATH).alias("path"))
    subroots = extend_paths(manifest.top, root).select(
        F.col("row").alias("tree"), F.struct(F.col("digest").alias("subroot"), F.col("known").alias("root")).alias("known"), "path"
    )
    return extend_paths(manifest.groups, subroots).select("row.*", F.col("digest").alias("leaf"), "known.*", "path")


def fold_path(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)
