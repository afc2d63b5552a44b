"""Near-duplicate documents by an LSH forest over MinHash signatures.

Every distinct text has one signature of minimum hashes of its 5-word
shingles. Each tree of the forest sorts the signatures from another starting
position, so that similar texts share a prefix in some tree. Texts whose
prefix of ``DEPTH`` hashes is shared form a region; where a region is crowded,
its deeper prefixes are regions too. Candidates are the neighbours with the
longest common prefix in each sorted order, and each region's most central
text, which links groups whose members resemble one original more than each
other. Every candidate is confirmed on the full shingle sets.

Where many texts share most of their shingles, as pages of one template do, a
text's neighbours need not be its duplicates. The groups of the forest are
therefore completed by a join that misses no pair: similar texts always share
one of their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.llm.hashing import POLYNOMIALS, WORD, mix
from marketpanel.session import Scratch, stored

SHINGLE = 5
HASHES = 64
TREES = 16
DEPTH = 3
DEEPER = (5, 8)
ORDER = max(DEEPER)  # hashes by which a tree is sorted
PARTS = 4
SAMPLE = 16  # one text in so many is read to learn which shingles are common
COMMON = 2**20  # most shingles that are told apart by how common they are
MULTIPLIERS = mix(np.arange(1, HASHES + 1, dtype=WORD)) | WORD(1)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted hashes of the distinct 5-word shingles of a text, A-Z lower-cased.

    Words are parted by ASCII white space. Fewer than five words are one
    shingle; no words are none.
    """
    data = np.frombuffer(text.lower(), np.uint8)
    inside = np.r_[False, ~SPACES[data], False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.zeros(0, WORD)
    sums = POLYNOMIALS[0].sums(data)
    words = POLYNOMIALS[0].parts(sums, edges[::2], edges[1::2])
    size = min(SHINGLE, len(words))
    shingles = np.full(len(words) - size + 1, size, WORD)
    for i in range(size):
        shingles = mix(shingles * WORD(0x9E3779B97F4A7C15) + words[i : len(words) - size + 1 + i])
    return np.unique(shingles)


def signature(shingles: np.ndarray) -> bytes:
    """The least value of each hash function over the set, as 32-bit numbers."""
    least = np.full(HASHES, 2**32 - 1, WORD)
    for i in range(0, len(shingles), 4096):
        part = shingles[i : i + 4096, None] * MULTIPLIERS
        np.minimum(least, (part >> WORD(32)).min(axis=0), out=least)
    return least.astype(">u4").tobytes()


def rarest(shingles: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first quarter of a set, and one more, by how common its shingles are and then by hash."""
    size = len(shingles) // 4 + 1
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        shingles = shingles[np.argsort(np.where(common[at] == shingles, counts[at], 0), kind="stable")]
    return shingles[:size]


def signed(text: Column, common: np.ndarray, counts: np.ndarray) -> Column:
    """Number of shingles, signature and rarest shingles of a text."""

    @F.arrow_udf("n_shingles bigint, signature binary, rare array<bigint>")
    def sign(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            shingles = shingle_set((value.as_py() or "").encode())
            rows.append((len(shingles), signature(shingles), rarest(shingles, common, counts)) if len(shingles) else (0, None, shingles))
        n, signatures, rare = zip(*rows) if rows else ((), (), ())
        ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
        values = np.concatenate([np.zeros(0, WORD), *rare]).view(np.int64)
        columns = [pa.array(n, pa.int64()), pa.array(signatures, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature", "rare"])

    return sign(text)


@F.arrow_udf(T.BinaryType())
def shingles_of(texts: pa.Array) -> pa.Array:
    return pa.array([shingle_set((t.as_py() or "").encode()).tobytes() for t in texts], pa.binary())


@F.arrow_udf(T.BooleanType())
def look_alike(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether signatures agree in 40% of the places: true for all but one in 500 million pairs with a similarity of 0.75."""
    rows = [np.frombuffer(b"".join(x.as_py() for x in side), np.uint32).reshape(-1, HASHES) for side in (a, b)]
    return pa.array((rows[0] == rows[1]).mean(axis=1) >= 0.4)


@F.arrow_udf(T.BooleanType())
def similar(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether shingle sets have 100 * intersection >= 75 * union."""
    rows = []
    for x, y in zip(a, b):
        x, y = np.frombuffer(x.as_py(), WORD), np.frombuffer(y.as_py(), WORD)
        common = len(x) + len(y) - len(np.union1d(x, y))
        rows.append(100 * common >= 75 * (len(x) + len(y) - common))
    return pa.array(rows, pa.bool_())


def text_key(text: Column) -> Column:
    """16 bytes that name a text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def rotated(tree: Column) -> Column:
    """The first hashes of the signature in the tree's order: from its own starting position around."""
    twice = F.concat("signature", F.substring("signature", 1, 4 * ORDER))
    return F.substring(twice, tree * (HASHES // TREES) * 4 + 1, F.lit(4 * ORDER))


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows, sorted by tree and signature, whose common prefix is deep enough."""
    last = None
    for batch in batches:
        keys, trees, orders = (batch.column(c).to_pylist() for c in ("key", "tree", "sorted"))
        pairs = []
        for row in zip(keys, trees, orders):
            if last and last[1] == row[1] and last[2][: 4 * DEPTH] == row[2][: 4 * DEPTH]:
                pairs.append((last[0], row[0]))
            last = row
        a, b = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def candidate_pairs(texts: DataFrame, scratch: Scratch) -> DataFrame:
    """Pairs of text keys from the forest; ``texts`` has key and signature."""
    tree = texts.select("key", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    tree = tree.select("key", "tree", rotated(F.col("tree")).alias("sorted"))
    region = lambda depth: F.xxhash64("tree", F.lit(depth), F.substring("sorted", 1, 4 * depth))
    shallow = tree.select("key", "tree", region(DEPTH).alias("region"))
    shared = shallow.groupBy("region").count().filter("count > 1")
    members = tree.withColumn("region", region(DEPTH)).join(shared, "region")
    members = scratch.store(members.select("key", "tree", "sorted", "region", "count"), "members")

    n = max(1, int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    in_order = members.select("key", "tree", "sorted").repartitionByRange(n, "tree", "sorted", "key").sortWithinPartitions("tree", "sorted", "key")
    adjacent = in_order.mapInArrow(neighbours, "a binary, b binary")

    # The text in the most crowded regions over all trees is the most central one. An original and its closest
    # copies can hardly be told apart by that, so each region's texts also elect one from each of ``PARTS`` parts.
    central = members.groupBy("key").agg(F.sum("count").alias("central"))
    m = members.join(central, "key").select("key", "central", F.explode(F.array("region", *map(region, DEEPER))).alias("region"))
    elect = F.max(F.struct("central", "key")).alias("middle")
    middles = m.groupBy("region").agg(elect, F.count("*").alias("n"))
    in_parts = members.join(central, "key").groupBy("region", F.pmod(F.hash("key"), F.lit(PARTS))).agg(elect, F.count("*").alias("n"))
    middles = middles.unionByName(in_parts.select("region", "middle", "n")).filter("n > 2").select("region", "middle.key").distinct()
    to_middle = m.select(F.col("key").alias("a"), "region").join(middles.withColumnRenamed("key", "b"), "region").select("a", "b")
    pairs = adjacent.unionByName(to_middle).filter("a != b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def common_shingles(docs: DataFrame, scratch: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that a sample of the texts repeats, sorted, and their counts; ``docs`` has key and text.

    They only order the shingles of a text. Any order gives the same pairs; one
    by true counts gives the fewest candidates.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set((t.as_py() or "").encode()) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, WORD), *sets]).view(np.int64))], ["shingle"])

    sample = docs.filter(F.pmod(F.xxhash64("key"), F.lit(SAMPLE)) == 0).groupBy("key").agg(F.first("text").alias("text"))
    repeated = sample.select("text").mapInArrow(explode, "shingle bigint").groupBy("shingle").count().filter("count > 2")
    repeated = scratch.store(repeated, "common")
    total = repeated.agg(F.sum("count")).first()[0] or 0
    found = repeated.filter(F.col("count") * COMMON >= total).toArrow()
    shingles, counts = found["shingle"].to_numpy().view(WORD), found["count"].to_numpy()
    order = np.argsort(shingles)
    return shingles[order], counts[order]


def missing_pairs(texts: DataFrame, groups: DataFrame, scratch: Scratch) -> DataFrame:
    """All pairs of texts in different groups that can be similar by the places of a shared shingle.

    ``texts`` has key, n_shingles and rare; ``groups`` has key and component.
    Similar sets of m and n shingles share at least 3/7 of m + n. All that they
    share stands, in either order, from the first shared shingle on, so each
    set has as many ``left`` from there. This also means that one of the two
    has 6/7 of its own size left: its ``spare`` is not negative.
    """
    places = texts.select(F.xxhash64("key").alias("text"), "n_shingles", F.posexplode("rare").alias("place", "shingle"))
    places = places.select("shingle", "text", F.col("n_shingles").cast("int").alias("n"), (F.col("n_shingles") - F.col("place")).cast("int").alias("left"))
    spare = F.col("left").cast("long") * 7 - F.col("n").cast("long") * 6
    same = Window.partitionBy("shingle")
    shared = places.withColumns({"texts": F.count("*").over(same), "most": F.max(spare).over(same)}).filter("texts > 1 and most >= 0")
    shared = scratch.store(shared.select("shingle", "text", "n", "left"), "shared")
    named = groups.select(F.xxhash64("key").alias("text"), "key", "component")
    shared = scratch.store(shared.join(named, "text").select("shingle", "key", "component", "n", "left", spare.alias("spare")), "places")

    # Groups meet before their texts do, so that a large group is never paired with itself.
    of = shared.groupBy("shingle", "component").agg(F.max("spare").alias("spare"))
    other = of.select("shingle", F.col("component").alias("other"), F.col("spare").alias("other_spare"))
    meet = of.filter("spare >= 0").join(other, "shingle").filter("component != other and spare + other_spare >= 0").select("shingle", "component", "other")
    a = shared.filter("spare >= 0").select("shingle", "component", F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"))
    b = shared.select("shingle", F.col("component").alias("other"), F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"))
    pairs = meet.join(a, ["shingle", "component"]).join(b, ["shingle", "other"]).filter("7L * least(left_a, left_b) >= 3L * (n_a + n_b)")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirmed(pairs: DataFrame, texts: DataFrame, docs: DataFrame, scratch: Scratch) -> DataFrame:
    """The candidate pairs whose full shingle sets are similar; ``docs`` has key and text."""
    s = texts.select("key", "signature", "n_shingles")
    of = lambda side: s.select(F.col("key").alias(side), F.col("signature").alias(f"sig_{side}"), F.col("n_shingles").alias(f"n_{side}"))
    pairs = pairs.join(of("a"), "a").join(of("b"), "b")
    pairs = pairs.filter("100 * least(n_a, n_b) >= 75 * greatest(n_a, n_b)").filter(look_alike("sig_a", "sig_b"))
    pairs = scratch.store(pairs.select("a", "b"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    # Copies collapse in the partial aggregate, so that no text with very many copies meets in one task of the join.
    sets = docs.groupBy("key").agg(F.first("text").alias("text")).join(wanted, "key")
    sets = scratch.store(sets.select("key", shingles_of("text").alias("shingles")), "sets")
    of = lambda side: sets.select(F.col("key").alias(side), F.col("shingles").alias(f"set_{side}"))
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(similar("set_a", "set_b")).select("a", "b")


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Component of every linked key: columns key and component, a key of its own group.

    Each round merges every key into its least neighbour and keeps the links
    between what remains, until none are left; then the merges are followed
    back. Rounds grow with the logarithm of the longest chain.
    """
    links = scratch.store(links, "links")
    merges = []
    while not links.isEmpty():
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        merges.append(scratch.store(least.select(F.col("a").alias("key"), F.least("a", "least").alias("into")), f"merges_{len(merges)}"))
        into = lambda side: merges[-1].select(F.col("key").alias(side), F.col("into").alias(f"new_{side}"))
        links = links.join(into("a"), "a").join(into("b"), "b").filter("new_a != new_b")
        links = scratch.store(links.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(), f"links_{len(merges)}")
    if not merges:
        return links.select(F.col("a").alias("key"), F.col("b").alias("component"))
    group = merges[0].select("key", F.col("into").alias("component"))
    for merge in merges[1:]:
        later = merge.select(F.col("key").alias("component"), "into")
        group = group.join(later, "component", "left").select("key", F.coalesce("into", "component").alias("component"))
    return group


def text_groups(d: DataFrame) -> DataFrame:
    """The group of every distinct text with words; ``d`` has id, text and key.

    Returns key, n_shingles, ``smallest`` (the least id of the group) and
    ``keeper`` (the key of the text that has it; the least key if several do).
    """
    # Each part's tables go once its groups are stored, so that no more than one part fills the disk.
    with Scratch(d.sparkSession, "near_duplicates", "groups") as kept:
        with Scratch(d.sparkSession, "near_duplicates", "forest") as scratch:
            counted = d.select("id", "key", signed(F.col("text"), *common_shingles(d, scratch)).alias("s"))
            texts = counted.groupBy("key").agg(F.min("id").alias("least_id"), F.first("s").alias("s"))
            linkable = kept.store(texts.select("key", "least_id", "s.*"), "texts").filter("n_shingles > 0")
            links = confirmed(candidate_pairs(linkable, scratch), linkable, d.select("key", "text"), scratch)
            groups = linkable.join(components(links, scratch), "key", "left")
            groups = kept.store(groups.select("key", "least_id", "n_shingles", F.coalesce("component", "key").alias("component")), "forest_groups")
        with Scratch(d.sparkSession, "near_duplicates", "missing") as scratch:
            links = confirmed(missing_pairs(linkable, groups, scratch), linkable, d.select("key", "text"), scratch)
            of = lambda side: groups.select(F.col("key").alias(side), F.col("component").alias(f"group_{side}"))
            links = links.join(of("a"), "a").join(of("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct()
            merged = components(links, scratch).select(F.col("key").alias("component"), F.col("component").alias("into"))
            groups = groups.join(merged, "component", "left").withColumn("component", F.coalesce("into", "component")).drop("into")
            groups = kept.store(groups, "all_groups")
        # Stored before the join, so that Spark can split it where one component holds many texts.
        first = F.min(F.struct(F.col("least_id").isNull(), F.col("least_id").alias("id"), "key")).alias("first")
        least = kept.store(groups.groupBy("component").agg(first), "smallest")
        result = groups.join(least, "component").select("key", "n_shingles", F.col("first.id").alias("smallest"), F.col("first.key").alias("keeper"))
        return stored(result, "near_duplicates", "result")


def group_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose 5-word shingle sets have a similarity of 0.75 or more, directly or by a chain.

    Returns id, n_shingles, component (the smallest id of the group) and
    ``first``: whether the row has that id. Equal texts are one text
    throughout, so copies cost nothing beyond their row. Texts that are null,
    empty or without words have no shingles and are linked with nothing: each
    is its own component. Rows without an id can't name a group; they count as
    first only where their group has no id at all. Of rows with the same id
    and group, all count as first. Other columns are ignored.
    """
    d = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), text_key(F.col(text_column)).alias("key"))
    rows = d.select("id", "key").join(text_groups(d).drop("keeper"), "key", "left")
    component = F.when(F.col("n_shingles").isNull(), F.col("id")).otherwise(F.col("smallest"))
    return rows.select(
        "id", F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"), component.alias("component"), F.col("id").eqNullSafe(component).alias("first")
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near duplicates, with all its columns.

    The row with the smallest id stays; rows without an id stay only where
    their group has no other. Rows that share id and text are one document, of
    which one row stays, whatever their other columns hold. Texts without
    words are linked with nothing, so each such document stays.
    """
    text = F.col(text_column)
    d = docs.select(F.col(id_column).alias("id"), text.alias("text"), text_key(text).alias("key"))
    name = lambda id: F.coalesce(F.concat(F.lit("="), id.cast("string")), F.lit(""))
    keepers = text_groups(d).filter("key = keeper").select("key", name(F.col("smallest")).alias("name"), F.lit(True).alias("keeps"))
    has_words = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(text_key(text).alias("key"), name(F.col(id_column)).alias("name"), has_words.alias("has_words"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = rows.join(keepers, ["key", "name"], "left").filter("keeps or not has_words")
    copy = F.row_number().over(Window.partitionBy("key", "name").orderBy(F.lit(0)))
    return rows.withColumn("copy", copy).filter("copy = 1").select("row.*")
