"""Allow and block rules for URLs, matched by a sorted sweep over host intervals.

Hosts are written as reversed labels (``blog.example.org`` becomes
``org.example.blog.``), so a rule for a host and all its subdomains covers one
interval of the sorted keys. Sorting rules and pages together and walking the
order, the rules open at a page are those enclosing the last rule passed: each
rule carries that stack of nested rules, and the page keeps the ones whose
interval still holds it and whose path its own path starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url)))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_key(host: Column) -> Column:
    """Reversed labels, each closed by a dot; the empty host is the empty key."""
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
    return F.when(host == "", F.lit("")).otherwise(key)


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Per distinct rule host: its key and every rule of that host or of a host around it."""
    rules = rules.select(
        F.translate(F.coalesce("host", F.lit("")), UPPER, LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).distinct()
    rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        "verdict",
        F.concat("host", "path").alias("rule"),
        "path",
        host_key(F.col("host")).alias("key"),
    )
    labels = F.reverse(F.split("host", r"\."))
    around = F.transform(
        F.sequence(F.lit(0), F.size(labels)),
        lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit("."))),
    )
    hosts = rules.select("host").distinct()
    enclosing = hosts.select(host_key(F.col("host")).alias("sort_key"), F.explode(F.array_distinct(around)).alias("around"))
    enclosing = enclosing.filter("length(around) <= length(sort_key)")
    own = rules.select(rule.alias("rule"), host_key(F.col("host")).alias("around"))
    return enclosing.join(own, "around").groupBy("sort_key").agg(F.collect_list("rule").alias("stack"))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """The longest fitting rule and its verdict for every page.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). A
    rule fits its host and all subdomains when the page's path starts with the
    rule's. The longest host plus path wins, then the longer host; if equal
    rules disagree, ``block`` wins. Without a fitting rule the verdict is
    ``default`` and ``rule`` is null. A null URL, or one without ``://``, has
    an empty host and path. Repeated rows are each judged; other columns of
    ``pages`` are ignored.

    Pages are dealt over many sweeps by hash, and every sweep gets all rules,
    so one host with most of the pages spreads evenly.
    """
    spark = pages.sparkSession
    sweeps = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    host, path = url_parts(F.col(url_column))
    page = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    page = page.withColumn("sort_key", host_key(F.col("host")))
    page = page.withColumn("sweep", F.pmod(F.hash("id", "sort_key", "path"), F.lit(sweeps)))
    stacks = rule_stacks(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    events = page.withColumn("is_page", F.lit(True)).unionByName(
        stacks.withColumn("is_page", F.lit(False)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("sweep").orderBy("sort_key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(so_far)).filter("is_page")
    fitting = F.filter("open", lambda r: F.startswith("sort_key", r["key"]) & F.startswith("path", r["path"]))
    judged = swept.withColumn("best", F.array_max(fitting))
    return judged.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
