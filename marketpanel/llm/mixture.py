"""Mixing sources to target weights with a low-discrepancy schedule.

The mixture is a sequence of slots of equally many words. Multiples of the
golden ratio, taken modulo one, are mapped through the cumulated targets of
the sources, so every stretch of the schedule holds each source in nearly its
target share. The n-th slot of a source then takes the n-th block of that
source's words, its documents laid end to end in shuffled order; a source that
must repeat starts over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import stored

RESOLUTION = 2**31
# The odd number next to RESOLUTION divided by the golden ratio.
GOLDEN_STEP = 1327217885
# Parts of the unit interval by which slots and sources are joined.
CELLS = 4096
# Runs of each source's shuffled order; each is numbered by itself.
RUNS = 4096


def word_count(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, line feed, vertical tab, form feed and return."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A join key that tells a null source from every named one."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(sizes: DataFrame, weights: list[int], repeats: int) -> DataFrame:
    """Words that each source should give: ``sizes`` has source, key and source_size, one row per source.

    Sources sorted by name, null last, take ``weights`` in turn and share the
    sum of all sizes by weight. None gives more than ``repeats`` times its
    size; what it can't give is shared again by weight. The common level per
    weight that settles this is the largest that any source sees after all
    sources with less room for their weight are filled.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("room", "key").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*map(F.lit, weights))
    t = sizes.withColumn("weight", F.get(turn, ((F.row_number().over(by_name) - 1) % len(weights)).cast("int")))
    t = t.withColumn("most", F.col("source_size") * repeats).withColumn("room", F.col("most") / F.col("weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    t = t.withColumn("level", left / sharing).withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.col("level"))
    return t.select("source", "key", "source_size", target.alias("target"))


def place_documents(docs: DataFrame, id_column: str, source_column: str, text_column: str, seed: int) -> DataFrame:
    """Each document's first word in its source's shuffled order; (key, run, place) names a row."""
    text = F.col(text_column)
    d = docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"))
    d = d.withColumn("key", source_key(F.col("source"))).withColumn("shuffled", F.xxhash64(F.lit(seed), "id"))
    d = stored(d.withColumn("run", F.pmod("shuffled", F.lit(RUNS)).cast("int")), "mixture", "sizes")
    runs = d.groupBy("key", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("key", "run", F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("run_start"))
    order = Window.partitionBy("key", "run").orderBy("shuffled", "id", "size")
    d = d.withColumn("place", F.row_number().over(order)).withColumn("until", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("run_start") + F.col("until") - F.col("size")
    return d.join(runs, ["key", "run"]).select("id", "source", "key", "run", "place", "size", start.alias("start"))


def slot_schedule(targets: DataFrame, block: int) -> DataFrame:
    """Which block of which source each slot takes: columns slot, key and nth, from 0."""
    spark = targets.sparkSession
    slots = F.ceil(F.round("target") / block)
    t = targets.select("key", slots.alias("slots")).filter("slots > 0")
    total = t.agg(F.sum("slots")).first()[0] or 0
    up_to = F.sum("slots").over(Window.orderBy("key"))
    bound = lambda n: F.floor(n / F.lit(max(total, 1)) * RESOLUTION)
    t = t.select("key", bound(up_to - F.col("slots")).alias("low"), bound(up_to).alias("high"))
    width = RESOLUTION // CELLS
    t = t.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.greatest("high", F.col("low") + 1) - 1) / width))))
    s = spark.range(total).withColumnRenamed("id", "slot")
    s = s.withColumn("point", (F.col("slot") + 1) % RESOLUTION * GOLDEN_STEP % RESOLUTION)
    s = s.withColumn("cell", F.floor(F.col("point") / width)).join(t, "cell").filter("point >= low and point < high")
    # Slots are numbered within stretches, and stretches after one another, so that no source is numbered by one task.
    s = s.select("key", "slot", F.floor(F.col("slot") / max(1, int(total**0.5))).alias("stretch"))
    counts = s.groupBy("key", "stretch").count()
    earlier = Window.partitionBy("key").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("key", "stretch", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    nth = F.row_number().over(Window.partitionBy("key", "stretch").orderBy("slot")) - 1
    return s.withColumn("in_stretch", nth).join(counts, ["key", "stretch"]).select("key", "slot", (F.col("first") + F.col("in_stretch")).alias("nth"))


def mix(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", weights: list[int] = [1, 2, 3], repeats: int = 3, block: int = 1024, seed: int = 17) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mix the documents; returns the pieces of the mixture, the placed documents and the targets.

    A piece is a run of a document's words in one slot: key, run and place of
    the document, slot, first_word (from 0) and n_words. Each source gives its
    target, rounded to whole words; where the schedule leaves a source a few
    slots short, its last blocks follow at the end. Documents without words,
    or with null text, have no pieces. A null source is a source of its own.
    Rows that share an id are separate documents. An empty table gives no
    pieces. The same rows and ``seed`` give the same mixture.
    """
    placed = stored(place_documents(docs, id_column, source_column, text_column, seed), "mixture", "placed")
    sizes = placed.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, repeats), "mixture", "targets")
    p = placed.filter("size > 0").join(targets.select("key", "source_size", F.round("target").cast("long").alias("words")), "key")
    # Each round through the source shifts the document by the source's size.
    p = p.withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    p = p.withColumn("begin", F.col("round") * F.col("source_size") + F.col("start"))
    p = p.withColumn("end", F.least(F.col("begin") + F.col("size"), F.col("words"))).filter("begin < end")
    p = p.withColumn("nth", F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("end") - 1) / block))))
    first = F.greatest("begin", F.col("nth") * block)
    last = F.least("end", (F.col("nth") + 1) * block)
    p = p.select("key", "run", "place", "id", "nth", (first - F.col("begin")).alias("first_word"), (last - first).alias("n_words"))
    schedule = slot_schedule(targets, block)
    slot = F.coalesce("slot", F.lit(2**62) + F.col("nth"))
    pieces = p.join(schedule, ["key", "nth"], "left").select("key", "run", "place", "id", slot.alias("slot"), "first_word", "n_words")
    return pieces, placed, targets


def words_taken(pieces: DataFrame, placed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mixture takes of it."""
    row = ["key", "run", "place", "id", "size"]
    none = placed.select(*row, F.lit(0).cast("long").alias("n_words"))
    taken = pieces.select("key", "run", "place", "id", F.lit(0).cast("long").alias("size"), "n_words").unionByName(none)
    taken = taken.groupBy("key", "run", "place", "id").agg(F.max("size").alias("size"), F.sum("n_words").alias("taken"))
    return taken.join(targets, "key").select("id", "size", "source_size", "target", "taken")
