"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# Largest estimated size, in bytes, of a side we hint for broadcast.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate for ``df``, or None when unavailable."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def input_bytes(df: DataFrame) -> int | None:
    """Total size of the tables that ``df`` reads, or None when unknown. Unlike the estimate for ``df``, joins do not multiply it."""
    try:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
    except Exception:
        return None
    # Spark gives the largest long for what it cannot size.
    return None if any(size >= 2**62 for size in sizes) else sum(sizes)


def sized_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint ``df`` for broadcast only when its estimated size is within ``limit``.

    Otherwise the side is returned unchanged and Spark plans a shuffle join;
    adaptive execution may still broadcast it once real sizes are known.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def computed(df: DataFrame) -> DataFrame:
    """``df``, a result of a few rows per key, computed now and cached.

    The optimizer takes an aggregate to be as large as its input. Once the rows are there, size checks see their real size,
    so the large side of a join is not shuffled for a table that fits into a broadcast.
    """
    df = df.cache()
    df.count()
    return df.select("*")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder: values that depend on the order of rows stay as they are."""
    path = f"{shared_dir(df.sparkSession)}/enerlytics/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_dimension(
    fact: DataFrame, dim: DataFrame, on: Sequence[str] | str, how: str = "inner", limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension when it is small."""
    return fact.join(sized_broadcast(dim, limit), on=on, how=how)
