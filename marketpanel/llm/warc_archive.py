"""A content-addressed archive of WARC records.

Payload bytes are stored once for each SHA-256 digest; the exact header of
every record is kept apart in a table of its own. A record is rebuilt by
joining its header with the payload of its digest, whose bytes are hashed
again whenever they are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.session import Scratch, write_table

LINE_END = "\r\n"


@dataclass(frozen=True)
class Archive:
    """The two folders of an archive: record headers, and payloads by digest."""

    path: str

    @property
    def headers(self) -> str:
        return f"{self.path}/headers"

    @property
    def payloads(self) -> str:
        return f"{self.path}/payloads"


def record_header(record_type: Column, date: str) -> Column:
    """The exact header of a record, blank line included."""
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "_")
    refers = F.when(
        record_type == "revisit",
        F.concat(
            F.lit("WARC-Refers-To: <urn:page:"), F.col("latest").cast("string"), F.lit(">" + LINE_END),
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" + LINE_END),
        ),
    ).otherwise("")
    return F.concat(
        F.lit("WARC/1.1" + LINE_END + "WARC-Type: "), record_type, F.lit(LINE_END),
        F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">" + LINE_END),
        F.lit("WARC-Target-URI: "), uri, F.lit(LINE_END),
        F.lit(f"WARC-Date: {date}{LINE_END}"),
        refers,
        F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1"), F.lit(LINE_END),
        F.lit("Content-Type: text/html" + LINE_END),
        F.lit("Content-Length: "), F.when(record_type == "revisit", F.lit("0")).otherwise(F.col("n_bytes").cast("string")),
        F.lit(LINE_END + LINE_END),
    )


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html", revisit_from: int = 1000, date: str = "1970-01-01T00:00:00Z") -> Archive:
    """Write one record per page to a new archive at ``path``.

    The payload is the page's text in UTF-8, empty for null. Of the records
    with equal payloads of ``revisit_from`` bytes or more, the one with the
    largest id is the response and the others revisit it (rows that share that
    largest id are all responses); shorter payloads are always responses. A
    record without an id revisits like any other. Other columns are ignored.
    """
    archive = Archive(path)
    payload = F.coalesce(F.col(payload_column), F.lit("")).cast("binary")
    page = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    page = page.withColumn("digest", F.sha2("payload", 256))
    # The partial aggregate keeps one copy per task, so a payload with very many copies is shuffled only a few times.
    write_table(page.groupBy("digest").agg(F.first("payload").alias("payload")), archive.payloads, compression="zstd")

    facts = page.select("id", "url", "digest", F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("n_bytes"))
    latest = facts.filter(F.col("n_bytes") >= revisit_from).groupBy("digest").agg(F.max("id").alias("latest"))
    record_type = F.when(F.col("latest").isNotNull() & ~F.col("id").eqNullSafe(F.col("latest")), "revisit").otherwise("response")
    with Scratch(pages.sparkSession, "archive") as scratch:
        # Stored before the join, so that Spark can split it where one payload has very many records.
        typed = facts.join(scratch.store(latest, "latest"), "digest", "left")
        write_table(typed.select("digest", record_header(record_type, date).alias("header")), archive.headers)
    return archive


def read_records(spark: SparkSession, archive: Archive) -> DataFrame:
    """Every record of the archive, rebuilt by joining headers and payloads.

    ``record`` holds the record's original bytes: header, payload (none for a
    revisit) and closing blank lines. ``payload`` is the full payload for
    revisits too, ``n_bytes`` and ``sha1`` are taken from its stored bytes. A
    payload that no longer matches its digest fails the read.
    """
    payloads = spark.read.parquet(archive.payloads)
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.sha1("payload"))
    payloads = payloads.select(
        "digest",
        "payload",
        F.octet_length("payload").cast("long").alias("n_bytes"),
        F.coalesce(intact, F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("sha1"),
    )
    field = lambda name, value: F.regexp_extract("header", rf"\n{name}: {value}\r\n", 1)
    as_id = lambda text: F.when(text != "", text).cast("long")
    record_type = field("WARC-Type", "([a-z]+)")
    body = F.when(record_type == "response", F.col("payload")).otherwise(F.lit(b""))
    return spark.read.parquet(archive.headers).join(payloads, "digest").select(
        as_id(field("WARC-Record-ID", "<urn:page:([^>]*)>")).alias("id"),
        record_type.alias("record_type"),
        as_id(field("WARC-Refers-To", "<urn:page:([^>]*)>")).alias("refers_to"),
        "n_bytes",
        "sha1",
        "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit((LINE_END * 2).encode())).alias("record"),
    )
