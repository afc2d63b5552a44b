"""Collocations: phrases whose words stand together more often than chance has it.

Words are numbered by falling frequency, so the pairs of the common words fall
into few square tiles of the table of all pairs. A task counts a crowded tile
by direct addressing, one cell for each pair, and sorts the pairs of the rest.

Frequent pairs are numbered by frequency in turn. Two overlapping phrases of n
words, one place apart, are a phrase of n + 1 words, so counting the pairs of
these numbers gives the next length. A phrase can only be frequent if both of
its parts are, so the texts get shorter with every length.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.ordering import with_position
from marketpanel.session import Scratch, stored

NO_LANGUAGE = "und"

# UTF-8 holds no such byte, so it can stand for the end of a piece.
END = b"\xff"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
FOLD = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PIECE_ENDS, string.ascii_lowercase.encode() + b" " + END * len(PIECE_ENDS)
)

TILE = 1024
# Tiles beyond the first 64 rows or columns are always counted by sorting.
HEAD = 64
CROWDED = TILE * TILE // 16

# Entries of a dictionary that a task holds at a time.
BLOCK = 1_000_000

Block = tuple[np.ndarray, np.ndarray] | dict[tuple[str, bytes], int]


def words_of(text: bytes) -> list[bytes]:
    """The words of a text in UTF-8, ASCII letters in lower case, with ``END`` between its pieces."""
    return text.translate(FOLD).replace(END, b" " + END + b" ").split()


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts by language and word; they go out whenever many words have piled up."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(END, None)
            words = pa.array([w.decode() for w in found], pa.string())
            yield pa.record_batch({"lang": pa.repeat(lang, len(words)), "word": words, "n": pa.array(found.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts[lang].update(words_of(text.as_py()))
        if sum(map(len, counts.values())) > BLOCK // 2:
            yield from flush()
    yield from flush()


def find_words(known: dict[str, dict[bytes, int]], batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words of a batch, -1 for others and at the end of pieces, and where each text begins."""
    found = []
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
        words = words_of(text.as_py())
        words.append(END)
        found.append(np.fromiter(map(known.get(lang, {}).get, words, repeat(-1)), np.int32, len(words)))
    return np.concatenate(found), np.cumsum([0, *map(len, found)])


def find_pairs(known: tuple[np.ndarray, np.ndarray], batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The same for phrases one word longer than those that ``ids`` numbers."""
    keys, numbers = known
    ids, starts = flat(batch["ids"])
    pairs, places = pairs_of(ids)
    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
    found = np.full(len(ids), -1, np.int32)
    found[places] = np.where(keys[at] == pairs, numbers[at], -1)
    return found, starts


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of the lists, one after another, and where each list begins."""
    starts = lists.offsets.to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), starts - starts[0]


def pairs_of(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each two neighbours that both have a number, as one integer, and the place of the first.

    Every text ends in -1, so none reaches into the next.
    """
    places = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
    return ids[places].astype(np.int64) << 32 | ids[places + 1], places


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of neighbouring numbers: crowded tiles by direct addressing, the rest sorted."""
    for batch in batches:
        pairs, _ = pairs_of(flat(batch["ids"])[0])
        row, column = pairs >> 32, pairs & 0xFFFFFFFF
        tile = np.where((row < HEAD * TILE) & (column < HEAD * TILE), row // TILE * HEAD + column // TILE, HEAD * HEAD)
        for t in np.flatnonzero(np.bincount(tile, minlength=HEAD * HEAD)[: HEAD * HEAD] >= CROWDED):
            here = tile == t
            cells = np.bincount(row[here] % TILE * TILE + column[here] % TILE, minlength=TILE * TILE)
            used = np.flatnonzero(cells)
            yield pair_batch(t // HEAD * TILE + used // TILE, t % HEAD * TILE + used % TILE, cells[used])
            tile[here] = -1
        keys, n = np.unique(pairs[tile >= 0], return_counts=True)
        yield pair_batch(keys >> 32, keys & 0xFFFFFFFF, n)


def pair_batch(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"left": pa.array(left.astype(np.int32)), "right": pa.array(right.astype(np.int32)), "n": pa.array(n.astype(np.int64))})


def number(find: Callable, known: Broadcast, last: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add what ``find`` knows to the numbers so far; after the last block only these go on, without the gaps."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        found, starts = find(known.value, batch)
        if "found" in batch.schema.names:
            found = np.maximum(found, flat(batch["found"])[0])
        if last:
            # One -1 behind each run of numbers is enough to keep runs apart.
            kept = (found >= 0) | (np.concatenate(([-1], found[:-1])) >= 0)
            starts = np.concatenate(([0], np.cumsum(kept)))[starts]
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(found[kept]))
            yield pa.record_batch({"ids": lists.filter(pa.array(np.diff(starts) > 0))})
        else:
            columns = {c: batch[c] for c in batch.schema.names if c != "found"}
            yield pa.record_batch(columns | {"found": pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(found))})


def number_texts(scratch: Scratch, texts: DataFrame, find: Callable, blocks: list[Callable[[], Block]], name: str) -> DataFrame:
    """Replace words, or phrases, by their numbers, one pass over the texts for each block of the dictionary."""
    context = texts.sparkSession.sparkContext
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.schema)
    for i, block in enumerate(blocks):
        known = context.broadcast(block())
        last = i == len(blocks) - 1
        result = "ids array<int>" if last else f"{schema}, found array<int>"
        texts = scratch.store(texts.mapInArrow(partial(number, find, known, last), result), f"{name}_{i}")
        known.destroy()
    return texts


def word_blocks(words: DataFrame) -> list[Callable[[], Block]]:
    def block(start: int) -> dict[str, dict[bytes, int]]:
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        for r in words.filter(F.col("id").between(start, start + BLOCK - 1)).toLocalIterator():
            known[r["lang"]][r["word"].encode()] = r["id"]
        return dict(known)

    return [partial(block, start) for start in range(0, words.count(), BLOCK)]


def pair_blocks(pairs: DataFrame) -> list[Callable[[], Block]]:
    def block(start: int) -> tuple[np.ndarray, np.ndarray]:
        rows = pairs.filter(F.col("id").between(start, start + BLOCK - 1)).select("left", "right", "id").toArrow()
        keys = rows["left"].to_numpy().astype(np.int64) << 32 | rows["right"].to_numpy()
        order = np.argsort(keys)
        return keys[order], rows["id"].to_numpy()[order].astype(np.int32)

    return [partial(block, start) for start in range(0, pairs.count(), BLOCK)]


def floor_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """floor(1000 * a * b / (c * d)) in exact arithmetic of up to 38 digits."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", wide(a) * F.lit(1000).cast("decimal(4,0)") * wide(b), wide(c) * wide(d)).cast("long")


def frequent_phrases(docs: DataFrame, text_column: str, lang_column: str, longest: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Every word and phrase that occurs often enough, and the number of words of each language.

    The phrases have lang, phrase, length, n and ``inside``: how often the most
    frequent phrase occurs that is one word longer and contains it, or null.
    """
    texts = docs.select(
        F.coalesce(lang_column, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_column, F.lit("")).cast("binary").alias("text")
    )
    with Scratch(docs.sparkSession, "collocations") as scratch:
        counts = texts.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
        counts = scratch.store(counts, "words")
        totals = stored(counts.groupBy("lang").agg(F.sum("n").alias("total")), "collocations", "totals")
        words = with_position(counts.filter(F.col("n") >= min_count), [-F.col("n"), "lang", "word"], "id")
        ids = number_texts(scratch, texts, find_words, word_blocks(words), "numbers_1") if words.count() else None
        phrases = words.select("id", "lang", F.col("word").alias("phrase"), F.col("word").alias("last"), "n")
        found = []
        for length in range(1, longest + 1):
            blocks = []
            if ids is not None:
                pairs = ids.mapInArrow(count_pairs, "left int, right int, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
                pairs = with_position(pairs.filter(F.col("n") >= min_count), [-F.col("n"), "left", "right"], "id")
                blocks = pair_blocks(pairs)
            here = phrases.select("id", "lang", "phrase", F.lit(length).alias("length"), "n")
            if not blocks:
                found.append(here.select("lang", "phrase", "length", "n", F.lit(None).cast("long").alias("inside")))
                break
            # The longest phrases need no numbers of their own.
            ids = number_texts(scratch, ids, find_pairs, blocks, f"numbers_{length + 1}") if length + 1 < longest else None
            longer = pairs.select(F.explode(F.array("left", "right")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("inside"))
            found.append(here.join(longer, "id", "left").select("lang", "phrase", "length", "n", "inside"))
            first = phrases.select(F.col("id").alias("left"), "lang", "phrase")
            second = phrases.select(F.col("id").alias("right"), "last")
            joined = pairs.join(first, "left").join(second, "right")
            phrases = scratch.store(joined.select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "n"), f"phrases_{length + 1}")
        result = found[0]
        for more in found[1:]:
            result = result.unionByName(more)
        return stored(result, "collocations", "phrases"), totals


def mine_collocations(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 5, min_count: int = 100, absorbed: int = 100, top: int = 2000
) -> DataFrame:
    """The strongest collocations of each language.

    A phrase has 2 to ``longest`` words of one piece of text and occurs at
    least ``min_count`` times, overlaps included. Its score compares its count
    with what its two parts would give by chance, in thousandths, for the cut
    that explains it best. A phrase goes if one that contains it occurs in
    ``absorbed`` percent of its places. Returns the ``top`` phrases of each
    language with rank, a (count), l and r (counts of the parts), n (words of
    the language) and score; ties go to the more frequent phrase, then to the
    first in byte order. Null texts have no words, a null language is ``und``.
    Repeated rows count each time; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, text_column, lang_column, longest, min_count)
    # A phrase inside a much longer one is also inside one that is a word longer, at least as frequent.
    kept = phrases.filter((F.col("length") > 1) & (F.col("inside").isNull() | (100 * F.col("inside") < absorbed * F.col("n"))))
    words = F.split("phrase", " ")
    cut = F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "length", F.col("n").alias("a"), words.alias("words"), cut).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.col("length") - F.col("k")), " ").alias("rest"),
    )
    part = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = floor_ratio(F.col("a"), F.col("total"), F.col("l"), F.col("r"))
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    # Each share of a language gives its best first, so that no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for group in (["lang", "share"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
