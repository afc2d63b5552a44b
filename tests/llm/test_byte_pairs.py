"""Token ids against the tokenizer library, and back to the same bytes."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from marketpanel.llm import byte_pairs
from marketpanel.llm.byte_pairs import Vocabulary
from marketpanel.llm.token_counts import PIECES

SCHEMA = "doc_id long, text string, ids string, row int"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.read_ranks("byte_bpe_multi_50k.tiktoken")


def library(ranks):
    return tiktoken.Encoding("test", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_pairs, "GROUP", 3000)
    rng = random.Random(2)
    words = ["the", " Haus", "über", "naïve", "日本語", "’s", "'s", "\n\n", "   ", "\t", "12345", "!!!", "<|endoftext|>", "՘", "😀", "\U0001df1f", "ελ", "क्षि", "\x00", "aaaaaaa"]
    texts = ["".join(rng.choice(words) + rng.choice(["", " "]) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    texts += [None, "", "a" * 50_000, "xyzzy" * 20_000, " " * 5000, texts[0], texts[0]]
    texts += ["".join(chr(c) for c in rng.choices([c for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000], k=50)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "old", 1) for i, t in enumerate(texts)], SCHEMA)
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).collect()
    plain = library(vocabulary.ranks)
    assert len(found) == len(texts)
    for r in found:
        assert np.frombuffer(r["ids"], "<u4").tolist() == plain.encode_ordinary(r["text"] or ""), r["text"]
        assert bytes(r["decoded"]) == (r["text"] or "").encode()


def test_a_pair_that_should_merge_sooner_does():
    # Made-up ranks: merging "ab" brings pairs of a lower rank than its own.
    tokens = [b"cab", b"abc", b"ab", b"bb", b"abab", b"aa", b"abca"]
    vocabulary = Vocabulary({bytes([i]): i for i in range(256)} | {t: 256 + i for i, t in enumerate(tokens)})
    plain = library(vocabulary.ranks)
    rng = random.Random(1)
    pieces = list({"".join(rng.choices("abc", k=rng.randint(1, 12))) for _ in range(2000)})
    for piece, ids in zip(pieces, vocabulary.replay([p.encode() for p in pieces])):
        assert ids.tolist() == plain.encode_ordinary(piece), piece
    for piece, ids in vocabulary.encode(pieces).items():
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode_ordinary(piece), piece


def test_no_texts(spark, vocabulary):
    docs = spark.createDataFrame([], SCHEMA)
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary).count() == 0
