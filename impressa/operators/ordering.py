"""Ordered numbering and running sums that stay distributed under skew.

A window partitioned by a hot key sends the whole key to one task.  These
helpers split each group into buckets, sum the buckets (a table of at most
``buckets`` rows per group), turn those sums into offsets, and finish with a
window per ``(group, bucket)``.  No task holds more than one bucket of a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _bucket(order_cols: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))


def exclusive_prefix_sum(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                         value_col: str, out_col: str, buckets: int = DEFAULT_BUCKETS,
                         bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over the earlier rows of the same group.

    Rows are ordered by ``(bucket, *order_cols)``, which must be unique within a
    group.  ``bucket`` defaults to a hash of the order columns (any fixed order
    will do); pass a column that grows with the order to keep the natural order.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    b = bucket if bucket is not None else _bucket(order_cols, buckets)
    d = df.withColumn("_pb", b)
    totals = d.groupBy(*group_cols, "_pb").agg(F.sum(value_col).alias("_pt"))
    w_off = (Window.partitionBy(*[F.col(c) for c in group_cols]).orderBy("_pb")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group_cols, "_pb",
                            F.coalesce(F.sum("_pt").over(w_off), F.lit(0)).alias("_po"))
    w_in = (Window.partitionBy(*[F.col(c) for c in group_cols], F.col("_pb")).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1))
    d = d.withColumn("_pi", F.coalesce(F.sum(value_col).over(w_in), F.lit(0)))
    # Without groups there is one offset per bucket.  With them both sides may be large, and rows are in order already.
    out = d.join(offsets.hint("merge" if group_cols else "broadcast"), [*group_cols, "_pb"])
    return out.withColumn(out_col, (F.col("_po") + F.col("_pi")).cast("bigint")).drop("_pb", "_po", "_pi")


def row_position(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], out_col: str,
                 buckets: int = DEFAULT_BUCKETS, bucket: Column | None = None) -> DataFrame:
    """Add ``out_col``: the row's position from 0 within its group (dense, no gaps)."""
    d = df.withColumn("_one", F.lit(1).cast("bigint"))
    return exclusive_prefix_sum(d, group_cols, order_cols, "_one", out_col, buckets, bucket).drop("_one")


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a global aggregate (at most one row) to every row.

    The aggregate is broadcast, as its size is fixed at one row; when it has
    no row the result is empty.
    """
    return (df.withColumn("_one_row", F.lit(0))
              .join(F.broadcast(one_row.withColumn("_one_row", F.lit(0))), "_one_row")
              .drop("_one_row"))
