"""Byte-level BPE: texts to token ids and back, by replaying the merges over whole collections.

A splitter cuts texts into short pieces, most of which recur all the time. The
different pieces of many texts are merged together: an index lists, for each
pair of tokens that can merge, all places where it stands. The pairs are then
merged in order of their rank, each at all of its places, and only the pairs
next to a merged one are looked up again. However long a piece is, its merges
cost no more than its length times the depth of the index.

Most pieces are short words, and pieces don't affect each other. So the short
ones stand below each other in a table, whose columns are the places, and each
pass makes the next merge by rank of every piece at once.

The collection is what a task holds. A piece that occurs in several tasks is
merged in each of them, which costs far less than to shuffle all texts.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.token_counts import PIECES, UNSETTLED

# Characters of the texts that are cut at a time, and pieces that a task remembers.
GROUP = 300_000
REMEMBERED = 250_000

# Bytes of the pieces that are merged in one table; longer ones go through the index.
WIDTHS = (8, 16, 32)
NEVER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """The rank of every token. A token's id is its rank, and tokens merge if their joined bytes have one."""

    ranks: dict[bytes, int]

    @cached_property
    def tokens(self) -> list[bytes]:
        found = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            found[rank] = token
        return found

    @cached_property
    def merges(self) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all pairs of tokens that merge, in order, and the rank of each."""
        ranks, size = self.ranks, len(self.tokens) + 1
        splits = ((ranks.get(t[:cut]), ranks.get(t[cut:]), rank) for t, rank in ranks.items() for cut in range(1, len(t)))
        found = np.array(sorted((a * size + b, rank) for a, b, rank in splits if a is not None and b is not None), np.int64)
        pairs, rank = found.reshape(-1, 2).T
        return np.append(pairs, size * size), np.append(rank, NEVER).astype(np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank that each two tokens merge to, or NEVER. A gap has the id after the last token."""
        pairs, rank = self.merges
        wanted = left.astype(np.int64) * (len(self.tokens) + 1) + right
        at = np.searchsorted(pairs, wanted)
        return np.where(pairs[at] == wanted, rank[at], NEVER)

    def replay_short(self, pieces: list[bytes], width: int) -> list[bytes]:
        """The packed token ids of pieces of at most ``width`` bytes, all merged together."""
        gap, columns = len(self.tokens), np.arange(width + 1)
        row = np.full((len(pieces), width + 1), gap, np.int32)
        ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        row[columns < np.array([len(p) for p in pieces], int)[:, None]] = ids[np.frombuffer(b"".join(pieces), np.uint8)]
        due = np.full(row.shape, NEVER, np.int32)
        due[:, :-1] = self.look_up(row[:, :-1], row[:, 1:])
        live = np.arange(len(pieces))
        while len(live):
            # The lowest rank of each piece; of equal ones the first.
            at = due[live].argmin(axis=1)
            rank = due[live, at]
            live, at, rank = (x[rank < NEVER] for x in (live, at, rank))
            # Later tokens move up by one place.
            source = np.minimum(columns + (columns > at[:, None]), width)
            for table in (row, due):
                table[live] = np.take_along_axis(table[live], source, axis=1)
            row[live, at] = rank
            # Place -1 is the gap at the end, which merges with nothing.
            for j in (at - 1, at):
                due[live, j] = self.look_up(row[live, j], row[live, j + 1])
        ends = 4 * np.cumsum((row != gap).sum(axis=1))
        packed = row[row != gap].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def encode(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each piece, packed as little-endian unsigned 32-bit integers."""
        groups = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            groups[next((w for w in WIDTHS if len(data) <= w), None)].append((piece, data))
        found = {}
        for width, group in groups.items():
            names, data = map(list, zip(*group))
            found.update(zip(names, self.replay_short(data, width) if width else (i.tobytes() for i in self.replay(data))))
        return found

    def replay(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The token ids of each piece, as little-endian unsigned 32-bit integers."""
        ranks, tokens = self.ranks, self.tokens
        ids = [ranks[bytes([b])] for b in range(256)]
        # All pieces in one row, with a gap behind each that merges with nothing.
        row = [id for piece in pieces for id in (*map(ids.__getitem__, piece), -1)]
        after = list(range(1, len(row) + 1))
        before = list(range(-1, len(row) - 1))
        merged = [-1] * len(row)
        places: dict[int, list[int]] = defaultdict(list)

        def look_up(i: int) -> int:
            """What the token at ``i`` and the next one merge to, or -1."""
            left, right = row[i], row[after[i]]
            merged[i] = rank = -1 if left < 0 or right < 0 else ranks.get(tokens[left] + tokens[right], -1)
            return rank

        for i in range(len(row) - 1):
            rank = look_up(i)
            if rank >= 0:
                places[rank].append(i)
        waiting = list(places)
        heapify(waiting)
        while waiting:
            rank = heappop(waiting)
            here = sorted(places.pop(rank, ()))
            for n, i in enumerate(here, 1):
                if merged[i] != rank:
                    continue  # a neighbour has taken one of the two
                gone = after[i]
                row[i], merged[gone] = rank, -1
                row[gone] = -2
                after[i] = after[gone]
                before[after[i]] = i
                sooner = False
                for j in (before[i], i):
                    new = look_up(j) if j >= 0 else -1
                    if new >= 0:
                        if new not in places:
                            heappush(waiting, new)
                        places[new].append(j)
                        sooner |= new < rank
                if sooner:
                    # The new pair comes first; the other places wait until it is merged.
                    places[rank] += here[n:]
                    heappush(waiting, rank)
                    break
        left = np.array(row, np.int32)
        left = left[left != -2]
        ends = np.flatnonzero(left == -1)
        return [left[a:b].astype("<u4") for a, b in zip(np.concatenate(([0], ends[:-1] + 1)), ends)]


def read_ranks(path: str) -> Vocabulary:
    """A rank file: on each line a token in base64 and its rank. The path may lie below TOKENIZER_DIR."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), "rb") as lines:
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


@cache
def is_symbol(character: str) -> bool:
    """Whether the tokenizer library takes a character for a symbol, and so for one piece with another symbol."""
    piece = "!" + character
    ranks = {bytes([b]): b for b in range(256)} | {piece.encode(): 256}
    return len(tiktoken.Encoding("one piece", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(piece)) == 1


def pieces_of(text: str) -> list[str]:
    """Cut a text as the tokenizer library does.

    The pattern library can know younger Unicode versions, in which characters
    are letters that the tokenizer library still takes for symbols.
    """
    if text.isascii() or not UNSETTLED.search(text):
        return PIECES.findall(text)
    known = "".join("§" if unicodedata.category(c) == "Cn" and is_symbol(c) else c for c in text)
    return [text[m.start():m.end()] for m in PIECES.finditer(known)]


def grouped(texts: Iterable[str]) -> Iterator[list[str]]:
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > GROUP:
            yield group
            group, size = [], 0
    yield group


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text", name: str = "ids") -> DataFrame:
    """Add the token ids of every whole text, packed as little-endian unsigned 32-bit integers.

    There are no special tokens: their strings are ordinary text. A null or
    empty text has no tokens. Rows and other columns stay as they are, but a
    column called ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        known: dict[str, bytes] = {}
        for batch in batches:
            packed = []
            for texts in grouped(t.as_py() or "" for t in batch):
                cut = [pieces_of(text) for text in texts]
                if len(known) > REMEMBERED:
                    known.clear()
                known.update(vocabulary.encode(set().union(*cut).difference(known)))
                packed += [b"".join(map(known.__getitem__, pieces)) for pieces in cut]
            yield pa.array(packed, pa.binary())

    return docs.withColumn(name, encode(F.col(text_column)))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null stays null, and an unknown id is an error."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = Vocabulary(shared.value).tokens
        text = lambda ids: b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        for batch in batches:
            yield pa.array([None if ids is None else text(ids) for ids in batch.to_pylist()], pa.binary())

    return encoded.withColumn(name, decode(F.col(ids_column)))
