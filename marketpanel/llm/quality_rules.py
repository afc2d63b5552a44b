"""Document quality: fixed limits, then robust outliers for each language and source.

Every text is described by a few counts. Documents that break a fixed limit
fail. The others are compared with the usual documents of their language and
source: a minimum-covariance-determinant estimate fits centre and spread to
the three quarters of them that lie closest together, so junk can't widen what
counts as usual, and documents at a large Mahalanobis distance are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.session import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines", "n_repeat_words"]
# Each transformed statistic, and the least standard deviation taken for it:
# smaller differences are never unusual, also where nearly all values are equal.
STATISTICS = {"word_length": 0.5, "symbols": 0.04, "upper_case": 0.08, "dup_lines": 0.25, "repeats": 0.2}
# Median of the chi-squared distribution with one degree of freedom per statistic.
CHI2_MEDIAN = 4.351
PARTS = 16  # tasks over which the rows of one cell or origin are dealt in a join


def characters_of(text: Column, character_class: str) -> Column:
    """How many characters of the class the text holds."""
    return F.length(text) - F.length(F.regexp_replace(text, f"[{character_class}]+", ""))


def text_statistics(docs: DataFrame, keep: list[Column], text: Column) -> DataFrame:
    """The columns ``keep`` and the counts of every whole text; null counts as empty."""
    d = docs.select(*keep, F.coalesce(text, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)
    d = d.select(
        *[c for c in d.columns if c != "text"],
        F.array_remove(F.split("text", "[ \\t-\\r]+"), "").alias("words"),
        lines.alias("lines"),
        characters_of(F.col("text"), SYMBOLS).alias("n_symbols"),
        characters_of(F.col("text"), "A-Z").alias("n_upper"),
    )
    three = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    windows = F.when(F.size("words") >= 3, F.transform(F.sequence(F.lit(0), F.size("words") - 3), three))
    others = [c for c in d.columns if c not in ("words", "lines")]
    d = d.select(
        *others,
        F.size("words").alias("n_words"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Sorted by hash, equal windows are neighbours; only texts with a repeat are sorted.
    with_place = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.array_sort(with_place))
    d = d.withColumn("ordered", ordered).drop("windows")
    twice = F.filter(
        "ordered",
        lambda w, i: F.coalesce(F.get("ordered", i - 1)["hash"] == w["hash"], F.lit(False))
        | F.coalesce(F.get("ordered", i + 1)["hash"] == w["hash"], F.lit(False)),
    )
    d = d.withColumn("at", F.array_sort(F.transform(twice, lambda w: w["at"]))).drop("ordered")
    # A window covers three words, or as many as there are up to the next repeated window.
    covered = F.transform("at", lambda a, i: F.least(F.coalesce(F.get("at", i + 1) - a, F.lit(3)), F.lit(3)))
    d = d.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda x, y: x + y), F.lit(0)))
    return d.drop("at").withColumns({c: F.col(c).cast("long") for c in COUNTS})


def statistic_vector() -> list[Column]:
    """The statistics, transformed so that their usual values are spread evenly."""
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return [
        (F.col("word_chars") / F.greatest("n_words", F.lit(1))).alias("word_length"),
        share("n_symbols", "word_chars").alias("symbols"),
        share("n_upper", "word_chars").alias("upper_case"),
        share("n_dup_lines", "n_lines").alias("dup_lines"),
        share("n_repeat_words", "n_words").alias("repeats"),
    ]


def with_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Join to every row what is known of its cell or origin; ``part`` keeps a large one from meeting in one task."""
    parts = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    return rows.join(parts, [key, "part"], "left")


def with_distance(rows: DataFrame, fits: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from the fit of its cell, by forward substitution."""
    names = list(STATISTICS)
    d = with_known(rows, fits, "cell")
    for i, x in enumerate(names):
        rest = F.col(x) - F.col(f"mean_{x}")
        for y in names[:i]:
            rest = rest - F.col(f"root_{x}_{y}") * F.col(f"z_{y}")
        d = d.withColumn(f"z_{x}", rest / F.col(f"root_{x}_{x}"))
    distance = sum((F.col(f"z_{x}") * F.col(f"z_{x}") for x in names), F.lit(0.0))
    return d.select(*rows.columns, (distance / F.col("scale")).alias("distance"))


def fit_cells(rows: DataFrame) -> DataFrame:
    """Mean and Cholesky root of the covariance of each cell's rows, with the least deviations added."""
    names = list(STATISTICS)
    pairs = [(x, y) for i, x in enumerate(names) for y in names[: i + 1]]
    # Each task sums its own rows before the shuffle, so a large cell sends no more than a small one.
    f = rows.groupBy("cell").agg(
        *[F.avg(x).alias(f"mean_{x}") for x in names],
        *[F.covar_pop(x, y).alias(f"cov_{x}_{y}") for x, y in pairs],
    )
    for x, y in pairs:
        i, j = names.index(x), names.index(y)
        rest = F.col(f"cov_{x}_{y}") + (STATISTICS[x] ** 2 if x == y else 0)
        for z in names[:j]:
            rest = rest - F.col(f"root_{x}_{z}") * F.col(f"root_{y}_{z}")
        f = f.withColumn(f"root_{x}_{y}", F.sqrt(rest) if i == j else rest / F.col(f"root_{y}_{y}"))
    return f.select("cell", *[f"mean_{x}" for x in names], *[f"root_{x}_{y}" for x, y in pairs])


def robust_fits(rows: DataFrame, steps: int, core: float) -> DataFrame:
    """Minimum-covariance-determinant fits of all cells by concentration steps.

    The start is the part of a cell closest to its medians. Each step fits the
    rows that the last fit finds closest, which never widens the fit. The last
    fit is scaled so that the median distance is that of normal rows, but is
    never made narrower than measured.
    """
    names = list(STATISTICS)
    medians = rows.groupBy("cell").agg(*[F.percentile_approx(x, 0.5).alias(f"median_{x}") for x in names])
    off = sum((F.pow((F.col(x) - F.col(f"median_{x}")) / s, 2) for x, s in STATISTICS.items()), F.lit(0.0))
    near = with_known(rows, medians, "cell").select(*rows.columns, off.alias("distance"))
    fits = None
    for step in range(steps):
        bound = stored(near.groupBy("cell").agg(F.percentile_approx("distance", core).alias("bound")), "quality", "bounds")
        closest = with_known(near, bound, "cell").filter("distance <= bound")
        fits = stored(fit_cells(closest).withColumn("scale", F.lit(1.0)), "quality", "fits")
        near = with_distance(rows, fits)
    middle = near.groupBy("cell").agg(F.percentile_approx("distance", 0.5).alias("middle"))
    scaled = fits.drop("scale").join(middle, "cell")
    return stored(scaled.withColumn("scale", F.greatest(F.lit(1.0), F.col("middle") / CHI2_MEDIAN)).drop("middle"), "quality", "fits")


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang", source_column: str = "source", min_words: int = 50, max_repeat_percent: int = 50, min_rows: int = 200, far: float = 30.0, steps: int = 3, core: float = 0.75, row: Column | None = None) -> DataFrame:
    """Counts, fixed limits and outlier verdict for every document.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of the words in 3-word windows that occur
    twice. ``kept``: not failed, and a squared robust distance of at most
    ``far``. A language and source with fewer than ``min_rows`` documents that
    pass is judged by all that pass in its language, a language with fewer by
    all of the table, however few. Null languages and sources are groups of
    their own; a null or empty text has no words and fails. One result for each
    input row, repeated ones too. ``row`` is carried along if given; other
    columns are ignored.
    """
    keep = [F.col(id_column).alias("id"), F.struct(F.col(lang_column).alias("lang"), F.col(source_column).alias("source")).alias("origin")]
    if row is not None:
        keep.append(row.alias("row"))
    d = text_statistics(docs, keep, F.col(text_column))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    d = stored(d.withColumn("base_failed", failed).select("*", F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part"), *statistic_vector()), "quality", "statistics")

    usual = d.filter("not base_failed").select("origin", "part", *STATISTICS)
    sizes = stored(usual.groupBy("origin").count(), "quality", "sizes")
    langs = sizes.groupBy("origin.lang").agg(F.sum("count").alias("in_lang")).select(F.struct("lang").alias("of"), "in_lang")
    pooled = F.when(F.col("count") >= min_rows, 0).when(F.col("in_lang") >= min_rows, 1).otherwise(2)
    # Level 0 is one language and source, 1 a language, 2 the table.
    cell = lambda level: F.struct(
        F.lit(level).alias("level"),
        F.when(F.lit(level < 2), F.col("origin.lang")).alias("lang"),
        F.when(F.lit(level < 1), F.col("origin.source")).alias("source"),
    )
    own = F.when(pooled == 0, cell(0)).when(pooled == 1, cell(1)).otherwise(cell(2))
    cells = sizes.withColumn("of", F.struct("origin.lang")).join(langs, "of").select("origin", own.alias("cell"))
    cells = stored(cells, "quality", "cells")
    # A document counts in every cell that it belongs to and some origin is judged by.
    member = sizes.select("origin", F.explode(F.array(*map(cell, range(3)))).alias("cell"))
    member = member.join(cells.select("cell").distinct(), "cell").groupBy("origin").agg(F.collect_list("cell").alias("cells"))
    member = stored(member, "quality", "members")
    fits = robust_fits(with_known(usual, member, "origin").select("part", F.explode("cells").alias("cell"), *STATISTICS), steps, core)
    judged = with_distance(with_known(d, cells, "origin"), fits)
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= far)
    return judged.withColumn("kept", kept)
