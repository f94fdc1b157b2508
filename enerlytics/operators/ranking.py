"""Ranks and running totals along a sorted column, without a whole-key window.

A window partitioned only by a key sorts the whole key in one task. Here
an approximate sketch of the sort column cuts each key into buckets of
similar size; totals per bucket give exact offsets, and the window runs only
inside each ``(key, bucket)``. Large inputs have their buckets cut again, as
often as their size asks for. Rows with equal sort values always share a
bucket, so ties are broken exactly as in a single sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import input_bytes, sized_broadcast
from .stats import lookup_join, null_safe_join

_G = "_rk_grp"

#: Input that one bucket should hold at most, and what a row counts for where only rows can be counted.
BUCKET_BYTES = 64 * 1024 * 1024
ROW_BYTES = 100


def bucket_levels(df: DataFrame, buckets: int) -> int:
    """How often the rows of ``df`` must be cut into ``buckets`` parts until a part has at most ``BUCKET_BYTES``."""
    size = input_bytes(df)
    if size is None:
        size = df.count() * ROW_BYTES
    levels = 1
    while size > BUCKET_BYTES * buckets**levels:
        levels += 1
    return levels


def sortable(c: Column, is_timestamp: bool = False) -> Column:
    """A double that sorts like ``c``; timestamps become microseconds since 1970 (no time zone)."""
    if is_timestamp:
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast("double")
    return c.cast("double")


def ordered_cumsum(
    df: DataFrame,
    keys: Sequence[str],
    order: Column,
    ties: Sequence[str],
    sums: dict[str, Column],
    descending: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Add running totals ``sums`` per key along ``order`` (then ``ties`` ascending).

    Each output column holds the total over rows of the key that sort at or
    before the row. ``order`` must be a non-null double; ``descending``
    reverses it (ties stay ascending). A sum of ``1`` gives a 1-based row number.
    ``buckets`` is the number of parts of each cut.
    """
    keys = list(keys)
    base = df if keys else df.withColumn(_G, F.lit(0))
    gkeys = keys or [_G]
    sv = (-order) if descending else order
    base = base.withColumn("_sv", sv).withColumns({f"_s_{n}": c for n, c in sums.items()})
    splits = [i / buckets for i in range(1, buckets)]
    tagged = base.withColumn("_b", F.lit(0).cast("long"))
    for _ in range(bucket_levels(df, buckets)):
        bounds = tagged.groupBy(*gkeys, "_b").agg(F.percentile_approx("_sv", splits, 1000).alias("_bnds"))
        inner = F.size(F.filter("_bnds", lambda b: b < F.col("_sv")))
        tagged = lookup_join(tagged, bounds, [*gkeys, "_b"], ["_sv", *ties]).withColumn("_b", F.col("_b") * buckets + inner).drop("_bnds")
    totals = tagged.groupBy(*gkeys, "_b").agg(*[F.sum(f"_s_{n}").alias(f"_t_{n}") for n in sums])
    before = Window.partitionBy(*gkeys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gkeys, "_b", *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums]
    )
    joined = null_safe_join(tagged, sized_broadcast(offsets), gkeys + ["_b"])
    inside = Window.partitionBy(*gkeys, "_b").orderBy("_sv", *ties).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = joined.withColumns({n: F.col(f"_o_{n}") + F.sum(f"_s_{n}").over(inside) for n in sums})
    return out.select(*df.columns, *sums.keys())


def row_number_by(
    df: DataFrame, keys: Sequence[str], order: Column, ties: Sequence[str], name: str = "rn", descending: bool = False
) -> DataFrame:
    """1-based row number per key along ``order`` then ``ties``."""
    out = ordered_cumsum(df, keys, order, ties, {name: F.lit(1)}, descending=descending)
    return out.withColumn(name, F.col(name).cast("long"))


def hash_uniform(seed: int | str, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from ``seed`` and the given columns."""
    h = F.xxhash64(F.lit(str(seed)), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(2**52)).cast("double") / F.lit(float(2**52)))
