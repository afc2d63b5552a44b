"""Removing passages of 400 bytes or more that occur more than once in a corpus.

Texts are parsed into phrases that depend on content alone. In every 400-byte
window the 64 bytes with the least rolling hash are its trigger; the windows
that share a trigger form a phrase, which reaches from the first window's start
to the last one's end. Equal windows have equal triggers at equal places, so:

- a window whose trigger string occurs once in the corpus is unique;
- in a phrase that occurs twice or more, every window is repeated;
- else the window may stand in another phrase around the same trigger string.

The last case arises at the edges of repeated passages only. There the phrases
are cut into blocks of 16 windows, placed alike around the trigger, to which
the same three rules apply with the bytes common to a block as its trigger; what
they leave open is compared window by window. Each step works on a dictionary
of distinct phrases or blocks, so many copies of a text cost little more than one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpanel.llm.hashing import POLYNOMIALS, WORD, mix
from marketpanel.llm.near_duplicates import text_key
from marketpanel.session import stored

LENGTH = 400
TRIGGER = 64
PLACES = LENGTH - TRIGGER + 1
# Windows are parsed in stretches whose places fit in the low bits of a hash.
PLACE_BITS = 20
STRETCH = 1 << (PLACE_BITS - 1)
BLOCK = 16
# A run of windows: those that may be equal share the group, and equal runs the content. Place is the trigger's start.
RUN = "key binary, group bigint, content bigint, first bigint, last bigint, place bigint"
COLUMNS = [c.split()[0] for c in RUN.split(", ")]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of each run of ``width`` neighbours, from running minima of fixed blocks."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(WORD).max, WORD)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def phrases(text: bytes) -> tuple[np.ndarray, ...]:
    """Trigger hash, content hash, starts of the first and last window, and trigger start of each phrase."""
    data = np.frombuffer(text, np.uint8)
    polynomial, found = POLYNOMIALS[0], []
    sums = polynomial.sums(data) if len(data) >= LENGTH else None
    for begin in range(0, len(data) - LENGTH + 1, STRETCH):
        end = min(begin + STRETCH, len(data) - LENGTH + 1)
        at = np.arange(begin, end + PLACES - 1)
        hashes = polynomial.parts(sums, at, at + TRIGGER)
        places = np.arange(len(at), dtype=WORD)
        least = sliding_least(hashes >> WORD(PLACE_BITS) << WORD(PLACE_BITS) | places, PLACES)
        place = (least & WORD((1 << PLACE_BITS) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        last = np.r_[first[1:], len(place)] - 1
        found.append((hashes[place[first]], polynomial.parts(sums, begin + first, begin + last + LENGTH), begin + first, begin + last, begin + place[first]))
    if not found:
        return (np.zeros(0, WORD), np.zeros(0, WORD), *[np.zeros(0, np.int64)] * 3)
    return tuple(map(np.concatenate, zip(*found)))


def as_rows(keys: pa.Array, owner: np.ndarray, columns: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Runs as batches of bounded size; ``owner`` is the index of each run's key."""
    for i in range(0, len(owner), 50_000):
        part = slice(i, i + 50_000)
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(owner[part])), *(pa.array(c[part].view(np.int64)) for c in columns)], COLUMNS)


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From key and text to one row per phrase."""
    for batch in batches:
        keys, texts = batch.columns
        for at in range(0, len(keys), 256):
            parsed = [phrases((t.as_py() or "").encode()) for t in texts[at : at + 256]]
            owner = np.repeat(np.arange(at, at + len(parsed)), [len(p[0]) for p in parsed])
            yield from as_rows(keys, owner, list(map(np.concatenate, zip(*parsed))))


def cut(split: Callable) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from key, text and open runs to smaller runs, made by ``split(data, runs)`` text by text."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, runs = batch.columns
            for i in range(len(keys)):
                r = runs[i].values
                data = np.frombuffer(texts[i].as_py().encode(), np.uint8)
                group, first, last, place = (r.field(c).to_numpy(zero_copy_only=False) for c in ("group", "first", "last", "place"))
                columns = split(data, group.view(WORD), first, last, place)
                yield from as_rows(keys, np.full(len(columns[0]), i), columns)

    return rows


def each(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` to its ``last``, and which pair each comes from."""
    n = last - first + 1
    owner = np.repeat(np.arange(len(n)), n)
    return first[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n), owner


def blocks(data: np.ndarray, group: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Cut phrases into blocks by the windows' distance from the trigger; the common bytes name the group."""
    sums = POLYNOMIALS[0].sums(data)
    number, owner = each((place - last) // BLOCK, (place - first) // BLOCK)
    nearest = place[owner] - number * BLOCK  # start of the block's window nearest to the trigger
    core = POLYNOMIALS[0].parts(sums, nearest, nearest - BLOCK + 1 + LENGTH)
    begin, end = np.maximum(nearest - BLOCK + 1, first[owner]), np.minimum(nearest, last[owner])
    return [mix(group[owner] ^ core), POLYNOMIALS[0].parts(sums, begin, end + LENGTH), begin, end, place[owner]]


def windows(data: np.ndarray, group: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray) -> list[np.ndarray]:
    """Cut blocks into single windows."""
    sums = POLYNOMIALS[0].sums(data)
    at, owner = each(first, last)
    content = POLYNOMIALS[0].parts(sums, at, at + LENGTH)
    return [group[owner], content, at, at, place[owner]]


@F.arrow_udf(T.StructType().add("n_removed", T.LongType()).add("n_spans", T.LongType()).add("kept", T.StringType()))
def without(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove the bytes from each first start up to the end of the window at the last start."""
    rows = []
    for text, spans in zip(texts, repeats):
        data = (text.as_py() or "").encode()
        kept, removed, n, done = [], 0, 0, -1  # -1: nothing removed yet
        for span in sorted((s["first"], s["last"] + LENGTH) for s in spans.as_py() or ()):
            if span[0] > done:
                n += 1
                kept.append(data[max(done, 0) : span[0]])
            removed += max(0, span[1] - max(done, span[0]))
            done = max(done, span[1])
        kept.append(data[max(done, 0) :])
        rows.append({"n_removed": removed, "n_spans": n, "kept": hashlib.sha256(b"".join(kept)).hexdigest()})
    return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.string())]))


def settle(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole (key, first, last), and one of each content that is still open.

    Counts are stored before they are joined: a join of two plain inputs is
    one that Spark can split where a common passage fills a group.
    """
    twice = stored(runs.groupBy("group").count().filter("count > 1").select("group"), "passages", "repeated_groups")
    runs = stored(runs.join(twice, "group"), "passages", "runs")
    dictionary = runs.groupBy("group", "content").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last", "place")).alias("at"))
    dictionary = stored(dictionary, "passages", "dictionary")
    whole = runs.join(dictionary.filter("n > 1").select("group", "content"), ["group", "content"]).select("key", "first", "last").distinct()
    several = stored(dictionary.groupBy("group").count().filter("count > 1").select("group"), "passages", "open_groups")
    return whole, dictionary.join(several, "group").select("at.key", F.struct("group", "at.first", "at.last", "at.place").alias("run"))


def by_text(whole: DataFrame, still_open: DataFrame) -> DataFrame:
    """Per text: its repeated runs and its open runs."""
    rows = whole.select("key", F.struct("first", "last").alias("repeat")).unionByName(still_open, allowMissingColumns=True)
    return rows.groupBy("key").agg(F.collect_list("repeat").alias("repeats"), F.collect_list("run").alias("runs"))


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every byte covered by a 400-byte string that also starts elsewhere in the corpus.

    Elsewhere may be in the same text. Texts are UTF-8 bytes, a null text is
    empty, and no string crosses from one text to another. All copies of a
    passage go, also where copies overlap; strings are judged on the input.
    Returns id, n_bytes, n_removed, n_spans (maximal removed runs) and
    kept_sha256 (of the remaining bytes), one row for each input row; other
    columns are ignored.
    """
    d = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"), text_key(F.col(text_column)).alias("key"))
    parsed = stored(d.select("key", "text").mapInArrow(parse, RUN), "passages", "parse")
    # Partial aggregation leaves few copies of a text per task before the shuffle.
    texts = d.groupBy("key").agg(F.first("text").alias("text")).join(by_text(*settle(parsed)), "key")
    texts = stored(texts, "passages", "texts")
    smaller = texts.filter(F.size("runs") > 0).select("key", "text", "runs").mapInArrow(cut(blocks), RUN)
    found = stored(by_text(*settle(stored(smaller, "passages", "blocks"))), "passages", "found")
    last = texts.select("key", "text").join(found.filter(F.size("runs") > 0).select("key", "runs"), "key")
    single, _ = settle(stored(last.mapInArrow(cut(windows), RUN), "passages", "windows"))
    more = found.select("key", F.explode("repeats").alias("r")).select("key", "r.*").unionByName(single)
    more = more.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("more"))
    none = F.array().cast("array<struct<first: bigint, last: bigint>>")
    changed = texts.join(more, "key", "left").withColumn("repeats", F.concat("repeats", F.coalesce("more", none)))
    changed = stored(changed.filter(F.size("repeats") > 0).select("key", without("text", "repeats").alias("r")), "passages", "removed")
    result = d.select("id", "key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("sha256"))
    return result.join(changed, "key", "left").select(
        "id",
        "n_bytes",
        F.coalesce("r.n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("r.n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("r.kept", "sha256").alias("kept_sha256"),
    )
