"""Exact token counts of whole texts for a byte-level BPE tokenizer.

Most words of ordinary text are single tokens. Which strings of the vocabulary
encode alone as one token is proved once with the tokenizer itself; in a text,
the pieces its splitter makes are then counted directly, and only pieces that
are no such string are merged.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

# The splitter of byte-level BPE vocabularies.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters that younger Unicode versions added or changed. Two libraries may
# class them differently, so a text that holds one is left to the tokenizer.
UNSETTLED = re.compile("[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7ff\uab6c-\uab6f\U00010000-\U0010ffff]")
REMEMBERED = 1_000_000


class PieceCounts(dict):
    """Tokens of each piece: 1 for proved strings, else found by merging and remembered.

    Beyond ``REMEMBERED`` entries it starts afresh from the proved strings, so
    its memory stays bounded; the counts do not depend on it.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.proved = whole_tokens(self.tokenizer)
        super().__init__(self.proved)

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
            self.update(self.proved)
        n = self[piece] = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        return n

    def count(self, text: str) -> int:
        if any(s in text for s in self.special) or not text.isascii() and UNSETTLED.search(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(text) > 1_000_000:  # no list of all pieces of a very long text
            return sum(self[m.group()] for m in PIECES.finditer(text))
        return sum(map(self.__getitem__, PIECES.findall(text)))


def whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """The vocabulary's strings that, encoded alone, give exactly one token."""
    decoder = decoders.ByteLevel()
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    strings = [decoder.decode([token]) for token in tokenizer.get_vocab() if token not in special]
    strings = [s for s in strings if s and "\ufffd" not in s]
    return {s: 1 for s, e in zip(strings, tokenizer.encode_batch(strings, add_special_tokens=False)) if len(e.ids) == 1}


@lru_cache(maxsize=4)
def piece_counts(path: str) -> PieceCounts:
    """One table for each worker process and tokenizer file."""
    return PieceCounts(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 512) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether the tokens exceed ``limit``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, by absolute path or below
    the folder that the environment variable TOKENIZER_DIR names on each node.
    Tokens that frame a text are not added; special strings inside a text count
    as the library counts them. A null text is empty and has 0 tokens. One row
    for each input row; other columns are ignored.
    """

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counts = piece_counts(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer_file))
        return pa.array([counts.count(t.as_py() or "") for t in texts], pa.int64())

    counted = docs.select(
        F.col(id_column),
        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"),
        tokens(F.col(text_column)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
