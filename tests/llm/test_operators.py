"""Each operator against a plain version of its rule, on small rows with nulls, copies and odd texts.

Texts, addresses, keys and card numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import (
    decontamination, mixture, near_duplicates, personal_data, quality_grades, quality_rules, repeated_passages,
    token_counts, url_rules, warc_archive,
)

DOCS = "doc_id long, text string, lang string, source string, words int, kept string, id string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, 1, "x", "y") for i, t in enumerate(texts)], DOCS)


def by_id(df, key="id"):
    return {r[key]: r for r in df.collect()}


def test_archive_rebuilds_every_record(spark, tmp_path):
    long = "é" * 600
    pages = [(1, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, "short"), (4, "u", "short"), (5, "u", None), (6, "u", "")]
    archive = warc_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = by_id(warc_archive.read_records(spark, archive))
    for i, _, html in pages:
        payload = (html or "").encode()
        head, _, body = bytes(found[i]["record"]).partition(b"\r\n\r\n")
        assert bytes(found[i]["payload"]) == payload and found[i]["sha1"] == hashlib.sha1(payload).hexdigest()
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 2) if i == 1 else ("response", None))
        assert body == (b"" if i == 1 else payload) + b"\r\n\r\n" and b"\nX: y" not in head
    assert spark.read.parquet(archive.payloads).count() == 3


def test_damaged_payload_is_not_read(spark, tmp_path):
    archive = warc_archive.write_archive(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string"), str(tmp_path / "a"))
    bad = spark.read.parquet(archive.payloads).withColumn("payload", F.lit(b"other")).collect()
    spark.createDataFrame(bad, "digest string, payload binary").write.mode("overwrite").parquet(archive.payloads)
    with pytest.raises(Exception, match="damaged payload"):
        warc_archive.read_records(spark, archive).collect()


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [None, "", "   a  b\n\n c", "<|endoftext|>x", "Don't 12345 été \U0001f600  x", sentence(rng, 3000), "z" * 5000, "꟒ ՘a"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    found = by_id(token_counts.count_tokens(documents(spark, texts), path), "doc_id")
    assert [found[i]["n_tokens"] for i in range(len(texts))] == [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    base = sentence(rng, 120).split()
    texts = [None, "", " \t", "one two", "One  TWO", "one two three"]
    for _ in range(40):  # copies that resemble the original more than each other
        words = base[:]
        words[rng.randrange(120)] = sentence(rng, 1)
        words[rng.randrange(120)] = sentence(rng, 1)
        texts.append(" ".join(words))
    texts += [" ".join(base)] * 3 + [sentence(rng, 80) for _ in range(20)]
    sets = list(map(shingles, texts))
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if least == [least[x] for x in least]:
            break
    found = by_id(near_duplicates.group_duplicates(documents(spark, texts)))
    assert [found[i]["component"] for i in range(len(texts))] == least
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert [found[i]["first"] for i in range(len(texts))] == [i == x for i, x in enumerate(least)]


def test_near_duplicates_among_pages_of_one_template(spark):
    rng = random.Random(8)
    template, texts = sentence(rng, 104), []
    for _ in range(400):  # two pages share 0.80 of their shingles if their own parts start alike, else 0.74
        start = sentence(rng, 5)
        texts += [f"{template} {start} {sentence(rng, 13)}" for _ in range(2)]
    sets = list(map(shingles, texts))
    alike = {(j, i) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if 100 * len(a & b) >= 75 * len(a | b)}
    assert alike == {(i, i + 1) for i in range(0, 800, 2)}
    found = by_id(near_duplicates.group_duplicates(documents(spark, texts)))
    assert [found[i]["component"] for i in range(800)] == [i - i % 2 for i in range(800)]


def test_near_duplicates_meet_across_partitions(spark):
    rng = random.Random(11)
    text = sentence(rng, 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")  # more than the two texts have rows in the forest
    try:
        found = by_id(near_duplicates.group_duplicates(documents(spark, [text, f"{text} {sentence(rng, 5)}"])))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [found[i]["component"] for i in range(2)] == [0, 0]


def test_grades_hold_on_unseen_texts(spark):
    rng = random.Random(3)
    marks = ["vile nasty", "dull bland", "fine lucid"]
    texts = [f"{sentence(rng, 30)} {marks[i % 3]} {sentence(rng, 30)}" for i in range(600)] + [None]
    ratings = spark.createDataFrame([(i, i % 3) for i in range(400)] + [(9999, 1), (5, None)], "doc_id long, grade int")
    found = by_id(quality_grades.grade_documents(documents(spark, texts), ratings))
    mean = [np.mean([found[i]["expected_grade"] for i in range(400, 600) if i % 3 == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2] and mean[2] - mean[0] > 1
    right = np.mean([found[i]["selected"] == (i % 3 == 2) for i in range(400, 600)])
    assert right > 0.9 and len(found) == 601


def test_mixture_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, rng.randint(0, 400)) if i % 9 else None, "en", [None, "a", "b", "c"][min(3, i % 7)], 1, "x", "y") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    taken = [by_id(mixture.words_taken(*mixture.mix(docs, block=64))) for _ in range(2)]
    assert taken[0] == taken[1]
    size, got, source = Counter(), Counter(), {r[0]: r[3] for r in rows}
    for i, r in taken[0].items():
        assert r["size"] == len((rows[i][1] or "").split()) and r["taken"] <= 3 * r["size"]
        size[source[i]] += r["size"]
        got[source[i]] += r["taken"]
    target, total, open_ = {}, sum(size.values()), {"a": 1, "b": 2, "c": 3, None: 1}
    while open_:
        level = (total - sum(target.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if w * level > 3 * size[s]]
        target |= {s: 3 * size[s] for s in full} if full else {s: w * level for s, w in open_.items()}
        open_ = {s: w for s, w in open_.items() if full and s not in full}
    for i, r in taken[0].items():
        assert r["target"] == pytest.approx(target[source[i]])
    assert all(abs(got[s] - target[s]) <= 1 for s in target)
    assert mixture.mix(docs.filter("false"))[0].count() == 0


def test_quality_counts_and_outliers(spark):
    rng = random.Random(5)
    texts = [sentence(rng, 100) for _ in range(300)] + [" | ".join(sentence(rng, 100).split()), "a b c " * 40, None, "", "x\nx\n \n\nx"]
    found = by_id(quality_rules.judge_quality(documents(spark, texts)))
    for i, text in enumerate(texts):
        words = (text or "").split()
        windows = list(zip(words, words[1:], words[2:]))
        hit = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)} if i >= 300 else set()
        lines = [x for x in (text or "").split("\n") if x.strip()]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert i < 300 or r["n_repeat_words"] == len(hit)
    assert {i for i in found if not found[i]["kept"]} == set(range(300, 305))


def test_rare_sources_are_judged_by_their_language(spark):
    rng = random.Random(9)
    junk = lambda: " | ".join(sentence(rng, 100).split())
    rows = [(i, sentence(rng, 100), "en", "large") for i in range(250)]
    rows += [(250 + i, junk(), *origin) for i, origin in enumerate([("en", "rare")] * 3 + [("xx", "large")] * 3 + [(None, None)])]
    rows += [(257, sentence(rng, 100), "en", "rare"), (258, sentence(rng, 100), "xx", None)]
    found = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {i for i in found if not found[i]["kept"]} == set(range(250, 257)) and len(found) == 259


def test_outliers_of_a_small_table_are_rejected(spark):
    rng = random.Random(10)
    texts = [sentence(rng, 100) for _ in range(40)] + [" | ".join(sentence(rng, 100).split())]
    found = by_id(quality_rules.judge_quality(documents(spark, texts)))
    assert [i for i in found if not found[i]["kept"]] == [40]


def test_longest_rule_wins(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/fr/", "allow"), ("a.com", "/fr/", "block"), ("", "/x", "block")]
    urls = [None, "no scheme", "http://Example.ORG/es/1?q#f", "http://www.example.org/en", "http://badexample.org/es/", "http://b.com/fr/", "http://z.a.com/fr/", "http://org", "ftp://net/xy", "http://b.net/y"]
    found = by_id(url_rules.judge_urls(documents(spark, urls).withColumnRenamed("text", "url"), spark.createDataFrame(rules, "host string, path string, verdict string"), "doc_id"), "doc_id")
    for i, url in enumerate(urls):
        host, path = "", ""
        if url and "://" in url:
            rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
            host, slash, path = rest.partition("/")
            host, path = host.lower(), slash + path
        fit = [(len(h + p), len(h), v, h + p) for h, p, v in rules if path.startswith(p) and (not h or host == h or host.endswith("." + h))]
        assert (found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) == (host, path, *((max(fit)[3], max(fit)[2]) if fit else (None, "allow")))


def test_repeated_passages_equal_a_byte_by_byte_search(spark):
    rng = random.Random(6)
    passage, other = sentence(rng, 150), sentence(rng, 110)
    texts = [None, "", "short", "a" * 1500, passage, passage, f"{sentence(rng, 90)} {passage[100:700]} {sentence(rng, 90)}", f"{other} {other}"]
    texts += [f"{sentence(rng, 40)} {passage[:399]}", f"é{passage[-450:]}ü", sentence(rng, 400)]
    starts = Counter(b[k : k + 400] for t in texts for b in [(t or "").encode()] for k in range(len(b) - 399))
    found = by_id(repeated_passages.remove_repeats(documents(spark, texts)))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 399):
            if starts[data[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        assert tuple(found[i])[1:] == (len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest())


def test_personal_data_is_found_and_replaced(spark):
    texts = ["mail jo.d@ex-a.example.com, 10.0.0.256 or 10.0.0.25", "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "call +1 (988) 555-2485 x", "password=b7db7aa4a5fcc78305 end", None, "", "no 12 data", "1" * 9000, "a@" * 3000]
    texts += [f"note {w} token = \"{hashlib.md5(w.encode()).hexdigest()}\" done" for w in "abcdefgh"]
    docs = documents(spark, texts)
    found = personal_data.find_personal_data(docs, row=F.struct("text"))
    rows = by_id(found.select("id", "fixed", "spans", personal_data.redacted("row.text", "spans").alias("text")))
    assert rows[0]["text"] == "mail <EMAIL>, 10.0.0.256 or <IP>"
    assert rows[1]["text"] == "card <CARD> not 4111 1111 1111 1112"
    assert rows[2]["text"] == "call <PHONE> x"
    assert rows[3]["text"] == "password=<SECRET> end" and not rows[3]["fixed"]
    assert all(rows[i]["text"] == texts[i] and not rows[i]["spans"] for i in (4, 5, 6, 7, 8))
    assert all('"<SECRET>"' in rows[i]["text"] for i in range(9, 17))


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_benchmark_windows_are_found_whole(spark, block_words):
    rng = random.Random(7)
    items = [(i, sentence(rng, 25)) for i in range(20)] + [(3, sentence(rng, 12)), (None, sentence(rng, 15)), (30, "tiny item"), (31, None), (32, "..")]
    words = [t.split() if t else [] for _, t in items]
    texts = [None, "", sentence(rng, 50), "A Tiny, ITEM!", " ".join(["x", *words[1][3:14], "y", *words[2]]), " ".join(words[4][:9]), " ".join(words[21]), " ".join(words[20] + words[3])]
    found = by_id(decontamination.find_items(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), block_words=block_words))
    windows = defaultdict(set)
    for item, text in items:
        for window in decontamination.windows_of(decontamination.words_of(text), 10):
            windows[window].add(item)
    for i, text in enumerate(texts):
        w, hit, ids = decontamination.words_of(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= {str(o) for o in owners if o is not None}
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(ids))
