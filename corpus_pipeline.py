"""From raw documents to a training mixture, in five stages.

Every stage takes (spark, docs, folder), with ``docs`` in the columns of the
documents table, and works on all documents that the stage before kept. Rows
are carried whole, so further columns of ``docs`` pass through unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import decontamination, mixture, near_duplicates, personal_data, quality_rules
from marketpanel.session import Scratch


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality limits or are outliers of their language and source."""
    judged = quality_rules.judge_quality(docs, row=F.struct(*docs.columns))
    return judged.filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; repeated rows leave one."""
    return near_duplicates.drop_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.find_items(docs, benchmark, row=F.struct(*docs.columns)).filter("n_hit = 0").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and credentials in the texts by the name of their kind."""
    found = personal_data.find_personal_data(docs, row=F.struct(*docs.columns)).select("row", "spans", F.col("row.text").alias("text"))
    some = F.size("spans") > 0
    found = found.select("row", some.alias("some"), F.when(some, personal_data.redacted("text", "spans")).otherwise(F.col("text")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("some"), F.length("text").cast("long")).otherwise(F.col("row")["n_chars"])}
    return found.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mixture, each with the pieces that the schedule takes of it.

    ``pieces`` holds slot, first_word and n_words in the order of the slots;
    ``taken`` is the sum of their words. Documents that the mixture doesn't
    need, or without words, are left out. These two columns replace any of the
    same name.
    """
    pieces, _, _ = mixture.mix(docs)
    plan = pieces.groupBy(F.col("id").alias("mixed_document")).agg(
        F.sum("n_words").alias("taken"), F.array_sort(F.collect_list(F.struct("slot", "first_word", "n_words"))).alias("pieces")
    )
    kept = [c for c in docs.columns if c not in ("taken", "pieces")]
    mixed = docs.select(F.struct(*kept).alias("row")).join(plan, F.col("row.doc_id").eqNullSafe(F.col("mixed_document")))
    return mixed.select("row.*", "taken", "pieces")


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored, and deleted once the next one is."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch, read = Scratch(spark, "pipeline"), []
    for name, stage in STAGES[:-1]:
        docs = scratch.store(stage(spark, docs, folder), name.replace(" ", "_"))
        scratch.drop(*read)
        read = [name.replace(" ", "_")]
    return STAGES[-1][1](spark, docs, folder)
