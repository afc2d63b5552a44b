"""One function per query over a folder of document, page and benchmark tables."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import byte_pairs, collocations, decontamination, merkle_manifest, mixture, near_duplicates, personal_data, quality_grades, quality_rules, repeated_passages, token_counts, url_rules, warc_archive
from marketpanel.session import fresh_work_path

TOKENIZER_FILE = "byte_bpe_50k.json"

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

# Host, path and verdict of the site rules applied to crawled pages.
SITE_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, read the archive back and report each record."""
    archive = warc_archive.write_archive(table(spark, folder, "pages"), fresh_work_path(spark, "llm", "archive"))
    r = warc_archive.read_records(spark, archive)
    return r.select(
        F.col("id").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), TOKENIZER_FILE)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the target weights of their sources; the words taken of each."""
    taken = mixture.words_taken(*mixture.mix(table(spark, folder, "documents")))
    return taken.withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict for every document."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "distance")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def joined_spans(spans: str) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents; the one with the smallest id is kept."""
    g = near_duplicates.group_duplicates(table(spark, folder, "documents"))
    return g.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("first").alias("kept"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(joined_spans("fixed").cast("binary"), 256).alias("base_sha256"),
        joined_spans("spans").alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose passages stand in each document."""
    found = decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document by the labels: 0 toxic, 1 poor, 2 good."""
    labels = table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    graded = quality_grades.grade_documents(table(spark, folder, "documents"), labels.select("doc_id", grade.alias("grade")))
    return graded.withColumnRenamed("id", "doc_id")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur elsewhere."""
    return repeated_passages.remove_repeats(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's root, a fifth of them after a change to their text.

    The change lower-cases the ASCII letters of documents whose id has a
    CRC-32 divisible by 5; those that hold capitals must fail.
    """
    docs = table(spark, folder, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(changed, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    now = merkle_manifest.leaf_digest([text if c == "text" else F.col(c) for c in DOCUMENT_COLUMNS])
    proofs = merkle_manifest.prove_rows(merkle_manifest.build_manifest(docs, DOCUMENT_COLUMNS, row=now))
    folded = proofs.withColumn("folded_root", merkle_manifest.fold_path(F.col("row"), F.col("path")))
    return folded.select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        merkle_manifest.path_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language, from all documents."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids again, and report digests of both."""
    vocabulary = byte_pairs.read_ranks(RANK_FILE)
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents").select("doc_id", "text"), vocabulary)
    decoded = byte_pairs.decode_ids(encoded, vocabulary)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
