"""Order-dependent building blocks that stay distributed.

Two patterns recur across the reports:

* a 0-based position of every row in a total order (a rank with no gaps), and
* the previous row of the same key in an order (a ``lag``).

A plain ``row_number()`` over an unpartitioned window, or a ``lag`` over a
window partitioned only by company, sends a whole table or a whole company to
one task. The helpers here split the work: positions come from rows stored in
sorted ranges plus the offset of each range, and lags are taken inside bounded
buckets (a year, a block of lines) and stitched across bucket borders from a
one-row-per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.session import stored

ColumnLike = str | Column


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_position(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "position",
    partition_by: Sequence[str] = (),
    nulls_last: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the 0-based rank of each row in ascending ``order`` (within ``partition_by``).

    ``order`` must be a total order on the rows; rows that tie in all of it are
    numbered in any order. Nulls sort first, but last in the columns listed in
    ``nulls_last``. The rows are sorted by range and stored once with the number
    of their range and their row in it, so the ranks don't change when a task
    runs again. Each range is then shifted by the rows of the ranges before it.
    """
    keys = [_col(c) for c in partition_by]
    for c in order:
        keys.append(F.asc_nulls_last(c) if isinstance(c, str) and c in nulls_last else _col(c).asc())
    sorted_rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The generated id counts a partition's rows from 0 in its lower 33 bits.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    rows = stored(sorted_rows.withColumns({"_range": F.spark_partition_id(), "_row": row}), "sorted_rows")
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, so both the window and the broadcast are small.
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = rows.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + F.col("_row"))
    if partition_by:
        starts = ranked.groupBy(*[F.col(c).alias(f"_key_{c}") for c in partition_by]).agg(F.min(name).alias("_start"))
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in partition_by])
        ranked = ranked.join(starts, same).withColumn(name, F.col(name) - F.col("_start"))
    return ranked.select(*df.columns, name)


def with_rank(df: DataFrame, order: Sequence[ColumnLike], name: str) -> DataFrame:
    """``with_position`` for a table that is already cut to a few rows: one task numbers them."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long") - 1)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    bucket: ColumnLike,
    carry: Sequence[str],
    prefix: str = "_prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row.

    The previous row is the one just before in ``order`` among rows with the
    same ``keys``; the first row gets nulls. ``bucket`` must not decrease along
    ``order`` (a year of the date, a block of source lines); it bounds the rows
    one window task sees. The last row of each bucket is found with ``max_by``
    (a partial aggregate) and handed to the first row of the next bucket
    through a window over the small one-row-per-bucket summary. ``has_prev``
    tells a real previous row from a missing one, whatever the values.
    """
    ordered = [_col(c) for c in order]
    b = df.withColumn("_bucket", _col(bucket))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*ordered)
    b = b.withColumn("_is_first", F.row_number().over(inner) == 1)
    for c in carry:
        b = b.withColumn(prefix + c, F.lag(c).over(inner))
    last = (
        b.groupBy(*keys, "_bucket")
        .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), F.struct(*ordered)).alias("_last"))
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.withColumn("_prev_last", F.lag("_last").over(across)).drop("_last")
    joined = b.join(last, [*keys, "_bucket"], "left")
    for c in carry:
        joined = joined.withColumn(
            prefix + c,
            F.when(F.col("_is_first"), F.col("_prev_last")[c]).otherwise(F.col(prefix + c)),
        )
    joined = joined.withColumn(
        "has_prev", ~F.col("_is_first") | F.col("_prev_last").isNotNull()
    )
    return joined.drop("_bucket", "_is_first", "_prev_last")
