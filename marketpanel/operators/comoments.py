"""Counts, sums and products of returns for every pair of companies, by blocks.

A join of returns by date makes a row for each pair and each date. Here the
returns of up to ``SIDE`` companies over ``DAYS`` calendar days are packed into
one matrix, and the sums of all pairs of two such blocks are matrix products.
What is shuffled are the packed matrices, once for each partner block. A task adds
up all ranges of dates of its two blocks, so each pair leaves it as one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIDE = 1024
DAYS = 2048
# Few companies are still dealt to so many blocks, to occupy several tasks.
BLOCKS = 3

NAMES = ["company_a", "company_b"]
SUMS = ["n", "x", "y", "xx", "yy", "xy"]
BOUNDS = ["low_x", "high_x", "low_y", "high_y"]


def pack(cells: pa.Table) -> pa.Table:
    """One row with the returns of a block as a matrix of companies by days; missing ones are NaN."""
    # Names are sorted once for each company, not for each return.
    company = cells["Company"].combine_chunks().dictionary_encode()
    names, place = np.unique(company.dictionary.to_numpy(zero_copy_only=False), return_inverse=True)
    values = np.full((len(names), DAYS), np.nan)
    values[place[company.indices.to_numpy()], cells["day"].to_numpy()] = cells["Daily_Return"].to_numpy()
    one = lambda c: cells[c].slice(0, 1).combine_chunks()
    return pa.table({"range": one("range"), "block": one("block"), "names": pa.array([names.tolist()]), "returns": pa.array([values.tobytes()], pa.binary())})


class Block:
    """The matrices of a block whose products give the sums over shared dates."""

    def __init__(self, names: list[str], packed: bytes):
        self.names = np.array(names, object)
        values = np.frombuffer(packed).reshape(len(names), DAYS)
        known = ~np.isnan(values)
        self.known = known.astype(float)
        self.value = np.where(known, values, 0.0)
        self.square = self.value**2
        # The place of each return among the company's sorted ones: sums of these integers are exact.
        self.ordered = np.sort(values, axis=1)
        places = np.array([np.searchsorted(*row) for row in zip(self.ordered, values)])
        self.place = np.where(known, places, 0).astype(float)

    def bounds(self, other: Block) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of each company's returns on the dates shared with those of ``other``.

        Both are the return itself if it is the same on all these dates, else they are infinite.
        """
        n, total, squares = (m @ other.known.T for m in (self.known, self.place, self.place**2))
        same = n * squares == total**2
        place = np.where(same, total // np.maximum(n, 1), 0).astype(int)
        value = np.take_along_axis(self.ordered, place, axis=1)
        return np.where(same, value, -np.inf), np.where(same, value, np.inf)


def range_sums(a: Block, b: Block, within: bool) -> dict[str, np.ndarray]:
    """The sums and bounds of all pairs across two blocks, or within one, over one range of dates."""
    n = a.known @ b.known.T
    if within:
        n = np.triu(n, 1)
    found = {
        "n": n, "x": a.value @ b.known.T, "y": a.known @ b.value.T, "xx": a.square @ b.known.T, "yy": a.known @ b.square.T, "xy": a.value @ b.value.T,
    }
    bounds = [*a.bounds(b), *(m.T for m in b.bounds(a))]
    # Pairs without a shared date in this range bound nothing.
    return found | {c: np.where(n > 0, m, np.inf if c.startswith("low") else -np.inf) for c, m in zip(BOUNDS, bounds)}


def block_sums(key: tuple, packed: pa.Table) -> pa.Table:
    """The sums of all pairs across two blocks, or within one, that share a date in these ranges."""
    first, second = (k.as_py() for k in key[-2:])
    packed = packed.sort_by("range")
    of = {(r, block): i for i, (r, block) in enumerate(zip(packed["range"].to_pylist(), packed["block"].to_pylist()))}
    names = [np.array(sorted({n for (_, block), i in of.items() if block == side for n in packed["names"][i].as_py()}), object) for side in (first, second)]
    total = {c: np.zeros((len(names[0]), len(names[1]))) for c in SUMS}
    total |= {c: np.full((len(names[0]), len(names[1])), np.inf if c.startswith("low") else -np.inf) for c in BOUNDS}
    for r in sorted({r for r, _ in of}):
        if (r, first) not in of or (r, second) not in of:
            continue
        a, b = (Block(packed["names"][of[r, side]].as_py(), packed["returns"][of[r, side]].as_buffer()) for side in (first, second))
        place = np.ix_(np.searchsorted(names[0], a.names), np.searchsorted(names[1], b.names))
        for c, sums in range_sums(a, b, first == second).items():
            join = np.minimum if c.startswith("low") else np.maximum if c in BOUNDS else np.add
            total[c][place] = join(total[c][place], sums)
    i, j = np.nonzero(total["n"])
    total = {c: m[i, j] for c, m in total.items()}
    pair = names[0][i], names[1][j]
    # The company whose name comes first is x.
    swap = pair[0] > pair[1]
    other = str.maketrans("xy", "yx")
    # What belongs to one company changes sides with it; n and xy belong to both.
    side = lambda c: c if c in ("n", "xy") else c.translate(other) if c in SUMS else c[:-1] + c[-1].translate(other)
    columns = [pa.array(np.where(swap, p, q), pa.string()) for p, q in (pair[::-1], pair)]
    columns += [pa.array(np.where(swap, total[side(c)], total[c])) for c in SUMS + BOUNDS]
    ranges = pa.repeat(packed["range"][0], len(i))
    return pa.table([ranges, *columns], names=["range", *NAMES, *SUMS, *BOUNDS])


def pair_moments(cells: DataFrame, only: DataFrame | None = None, yearly: bool = False) -> DataFrame:
    """For each pair a < b with a shared date: overlap, and cov, var_x and var_y over the shared dates.

    ``cells`` holds at most one return for each company and date; it is read
    twice, so store it first. With ``only``, a table of companies, pairs of two
    others are left out. A variance is exactly 0 if the returns are all equal.
    ``yearly`` gives a row for each ``year`` in which the pair shares a date.
    """
    if only is None:
        known = cells.withColumn("chosen", F.lit(True))
    else:
        chosen = only.select("Company", F.lit(True).alias("chosen"))
        known = cells.join(chosen, "Company", "left").withColumn("chosen", F.coalesce("chosen", F.lit(False)))
    counts = {r["chosen"]: r["n"] for r in known.groupBy("chosen").agg(F.count_distinct("Company").alias("n")).collect()}
    # Blocks of chosen companies are numbered first. They meet all blocks, the others only them.
    first, rest = (max(-(-n // SIDE), min(n, BLOCKS)) for n in (counts.get(True, 0), counts.get(False, 0)))
    share = lambda n: F.pmod(F.xxhash64("Company"), F.lit(max(n, 1))).cast("int")
    block = F.when(F.col("chosen"), share(first)).otherwise(share(rest) + first)
    day = F.datediff("Date", F.lit("1970-01-01").cast("date"))
    placed = known.filter(F.lit(first > 0)).select(
        "Company", "Daily_Return", (F.year("Date") if yearly else F.floor(day / DAYS).cast("int")).alias("range"), F.pmod(day, F.lit(DAYS)).alias("day"), block.alias("block")
    )
    packed = placed.groupBy("range", "block").applyInArrow(pack, "range int, block int, names array<string>, returns binary")
    last = F.when(F.col("block") < first, first + rest - 1).otherwise(max(first, 1) - 1)
    met = packed.select("*", F.explode(F.sequence(F.lit(0), last)).alias("partner"))
    met = met.select("*", F.least("block", "partner").alias("a"), F.greatest("block", "partner").alias("b")).drop("partner")
    schema = ", ".join(["range int"] + [f"{c} string" for c in NAMES] + [f"{c} double" for c in SUMS + BOUNDS])
    # Each pair of companies is in one group, or in one for each year.
    total = met.groupBy(*["range"] * yearly, "a", "b").applyInArrow(block_sums, schema)
    total = total.withColumnRenamed("range", "year") if yearly else total.drop("range")
    keys = ["year", *NAMES] if yearly else NAMES
    mean = lambda c: F.col(c) / F.col("n")
    variance = lambda c: F.when(F.col(f"low_{c}") == F.col(f"high_{c}"), 0.0).otherwise(mean(c + c) - mean(c) * mean(c))
    return total.select(
        *total.columns[: len(keys)],
        F.col("n").cast("long").alias("overlap"),
        (mean("xy") - mean("x") * mean("y")).alias("cov"),
        variance("x").alias("var_x"),
        variance("y").alias("var_y"),
    )
