"""Pipeline stages on odd rows: extra columns whose names the stages use themselves, repeated rows, missing ids."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_columns_of_any_name_pass_through(spark):
    # The address is made up for the test.
    texts = ["write to someone@example.org today " + "word " * 20, "nothing to hide here", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.withColumns({c: F.lit("mine") for c in ("id", "row", "spans", "some", "taken")})
    redacted = corpus_pipeline.redact_personal_data(spark, docs, "")
    found = {r["doc_id"]: r for r in redacted.collect()}
    assert redacted.columns == docs.columns and {r["spans"] for r in found.values()} == {r["id"] for r in found.values()} == {"mine"}
    assert found[0]["text"].startswith("write to <EMAIL> today") and found[0]["n_chars"] == len(found[0]["text"])
    assert [found[i]["text"] for i in (1, 2, 3)] == texts[1:] and found[1]["n_chars"] == 5
    assert corpus_pipeline.redact_personal_data(spark, docs.drop("n_chars"), "").count() == 4

    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert {r["doc_id"] for r in mixed} == {0, 1} and all(r["taken"] > 0 and r["id"] == "mine" for r in mixed)


def test_one_row_stays_of_each_group_of_near_duplicates(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (1, long), (2, long + " more"), (1, long + " other"), (3, "a b"), (None, "a b"), (None, "c"), (None, "c"), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("mine") for c in ("id", "key", "name", "row", "copy", "keeps")})
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    found = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(found, key=str) == sorted([next(r for r in found if r[0] == 1), (3, "a b"), (None, "c"), (4, None), (5, "")], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0
