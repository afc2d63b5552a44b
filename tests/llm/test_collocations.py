"""Collocations against plain counts of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marketpanel.llm import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, rank int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_collocations(rows, longest, min_count, absorbed, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang] += len(words)
            counts.update((lang, words[i:i + k]) for i in range(len(words)) for k in range(1, longest + 1) if i + k <= len(words))
    frequent = {p: n for p, n in counts.items() if n >= min_count and len(p[1]) > 1}
    found = {}
    for (lang, words), a in frequent.items():
        inside = lambda longer: any(longer[i:i + len(words)] == words for i in range(len(longer) - len(words) + 1))
        if any(l == lang and len(w) > len(words) and 100 * n >= absorbed * a and inside(w) for (l, w), n in frequent.items()):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * totals[lang] // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
        for lang, phrases in found.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(phrases)[:top], 1)
    }


def rows_of(df):
    return {tuple(r[c] for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")) for r in df.collect()}


def as_table(spark, rows):
    return spark.createDataFrame([(1, t, lang, 5, "x", 1) for t, lang in rows], SCHEMA)


@pytest.mark.parametrize("absorbed, top, block, crowded", [(100, 2000, 1_000_000, 1 << 16), (80, 7, 10, 1)])
def test_collocations_equal_plain_counts(spark, monkeypatch, absorbed, top, block, crowded):
    # Small blocks need several passes; a low bound makes every tile crowded.
    monkeypatch.setattr(collocations, "BLOCK", block)
    monkeypatch.setattr(collocations, "CROWDED", crowded)
    rng = random.Random(3)
    words = ["The", "of", "é", "New", "york", "\x00", "a-b", "ÿ", "x\x1fy", " ", "日本"]
    phrases = ["new York City hall today", "a a a a", "the\tof the of"]
    rows = []
    for i in range(400):
        parts = [rng.choice(words + phrases if i % 2 else words) for _ in range(rng.randint(0, 30))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", ", ", "\n", "\t", ".", "\r\n"]) for p in parts), rng.choice(["en", "de", None])))
    rows += [(None, "en"), ("", None), (" .,;", "fr"), ("only once", "fr"), ("long words here " * 3000, "es")] + rows[:3]
    found = rows_of(collocations.mine_collocations(as_table(spark, rows), min_count=12, absorbed=absorbed, top=top))
    assert found == plain_collocations(rows, 5, 12, absorbed, top) and len(found) > 20


@pytest.mark.parametrize("rows", [[], [(None, None)], [("a b", "en")], [("a, b. ", "en")] * 200])
def test_tables_without_phrases(spark, rows):
    assert collocations.mine_collocations(as_table(spark, rows)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    a, b, c, d = 10**13 + 7, 10**14 + 3, 10**13 + 9, 10**13 + 11
    row = spark.range(1).select(collocations.floor_ratio(F.lit(a), F.lit(b), F.lit(c), F.lit(d)).alias("x")).first()
    assert row["x"] == 1000 * a * b // (c * d)


def test_crowded_tiles_are_counted_like_the_rest(monkeypatch):
    monkeypatch.setattr(collocations, "CROWDED", 50)
    rng = np.random.default_rng(1)
    ids = np.concatenate([rng.integers(-1, 3000, 5000), rng.integers(-1, 20, 5000), rng.integers(60_000, 90_000, 500), [-1]]).astype(np.int32)
    batch = pa.record_batch({"ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), pa.array(ids))})
    found = Counter()
    for part in collocations.count_pairs(iter([batch])):
        for row in part.to_pylist():
            found[row["left"], row["right"]] += row["n"]
    assert found == Counter((a, b) for a, b in zip(ids.tolist(), ids[1:].tolist()) if a >= 0 and b >= 0)
