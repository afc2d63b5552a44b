"""Finding benchmark items inside documents by a prefix-filtered containment join.

A window of an item occurs in a document only if all its words do, its rarest
word included. So windows are filed under their rarest word, by document
frequency over the whole corpus. A document looks up its own words there; each
match fixes where the window would have to start, which must leave room for
all its words, and the words at that place are then compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.session import stored

# Digits, letters and everything beyond ASCII make words; A-Z are lower-cased.
LETTERS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20 for b in range(256)
)
FOUND = "struct<n_words: bigint, n_hit: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"

FOUND_ARROW = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LETTERS).split()


def windows_of(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; shorter items are one run."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def document_frequency(docs: DataFrame, text_column: str, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many documents hold each of ``words``; the result is no larger than they are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(words.intersection(words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counts = docs.select(text_column).mapInArrow(count, "word binary, n bigint")
    return {bytes(r["word"]): r["n"] for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def file_windows(items: list[tuple[str, list[bytes]]], size: int, frequency: dict[bytes, int]) -> dict[bytes, list]:
    """Windows filed under their rarest word: its offset, the window, and the items that have it."""
    owners = defaultdict(set)
    for item, words in items:
        for window in windows_of(words, size):
            owners[window].add(item)
    filed = defaultdict(list)
    for window, ids in owners.items():
        offset = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        if all(w in frequency for w in window):
            filed[window[offset]].append((offset, list(window), sorted(i for i in ids if i is not None)))
    return dict(filed)


def find_windows(words: list[bytes], filed: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """Merged spans of words that windows cover (end exclusive), and the items found."""
    spans, items = [], set()
    if not filed.keys().isdisjoint(words):
        for i, word in enumerate(words):
            for offset, window, ids in filed.get(word, ()):
                first = i - offset
                if 0 <= first <= len(words) - len(window) and words[first : first + len(window)] == window:
                    spans.append((first, first + len(window)))
                    items.update(ids)
    merged: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
        else:
            merged.append((first, last))
    return merged, items


def finder(index: Broadcast) -> Callable[[str], Column]:
    """A column function that looks up texts in the filed windows."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = words_of(text.as_py())
            spans, items = find_windows(words, index.value)
            hit = sum(last - first for first, last in spans)
            rows.append({"n_words": len(words), "n_hit": hit, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)})
        return pa.array(rows, FOUND_ARROW)

    return find


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text", size: int = 10, block_words: int = 2_000_000, row: Column | None = None) -> DataFrame:
    """For every document: its words, the words inside an item's window, and the items found.

    A window is ``size`` consecutive words of an item, or the whole item if it
    has fewer words. Items are looked up in blocks of about ``block_words``
    words, which bounds what each task holds; more items mean more passes.
    Items with equal ids count as one; an item without an id marks words but
    isn't listed. Null or empty texts have no words. Returns id, n_words,
    n_hit, spans (of words, end exclusive) and items for each input row; ``row``
    is carried along if given, other columns are ignored.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * block_words)
    carried = [] if row is None else [row.alias("row")]
    keyed = docs.select(F.col(id_column).alias("id"), *carried, F.col(text_column).alias("text"))
    found = None
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        part = [(r["item"], words_of(r["text"])) for r in part]
        frequency = document_frequency(keyed, "text", frozenset(w for _, words in part for w in words))
        index = docs.sparkSession.sparkContext.broadcast(file_windows(part, size, frequency))

        find = finder(index)
        names = ["id", *["row"] * len(carried)] if found is None else ["id"]
        here = keyed.select(*names, F.xxhash64("text").alias("text_key"), find("text").alias("found")).select(*names, "text_key", "found.*")
        found = here if found is None else join_found(stored(found, "benchmark", "found"), here)
    return found.drop("text_key")


def join_found(found: DataFrame, more: DataFrame) -> DataFrame:
    """Add the finds of another block of items to those so far."""
    more = more.filter("n_hit > 0").groupBy("id", "text_key").agg(F.first("spans").alias("more_spans"), F.first("items").alias("more_items"))
    both = found.alias("a").join(more.alias("b"), F.expr("a.id <=> b.id and a.text_key = b.text_key"), "left")
    none = F.array().cast("array<struct<first: bigint, last: bigint>>")
    spans = F.array_sort(F.concat("spans", F.coalesce("more_spans", none)))
    # Fold sorted spans into the words covered and the end reached so far.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    step = lambda s, x: F.struct(
        (s["n"] + F.greatest(x["last"] - F.greatest(x["first"], s["end"]), F.lit(0))).alias("n"), F.greatest(x["last"], s["end"]).alias("end")
    )
    items = F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>"))))
    carried = [c for c in found.columns if c == "row"]
    return both.select("a.id", *carried, "a.text_key", "n_words", F.aggregate(spans, start, step)["n"].alias("n_hit"), spans.alias("spans"), items.alias("items"))
