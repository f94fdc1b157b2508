"""Correlations between the columns of a series at many lags.

A series is cut into blocks of consecutive rows. The first rows of each block are also sent to the block before, so that lags
reach across the border. Each block is reduced to sums per pair of columns and lag, and the sums are added up per series:
the work is spread over a long series' blocks, and what is shuffled does not depend on their length.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .series import row_positions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 4096
SUMS = ("n", "x", "y", "xx", "yy", "xy")
BOUNDS = ("x_min", "x_max", "y_min", "y_max")


def block_sums(values: np.ndarray, own: int, max_lag: int) -> dict[str, np.ndarray]:
    """Sums and bounds over the first ``own`` rows and those ``lag`` rows later, as arrays of (lag, leader, follower).

    Only pairs without NaN count.
    """
    known = ~np.isnan(values)
    filled = np.where(known, values, 0.0)
    width = values.shape[1]
    out = {name: np.zeros((max_lag, width, width)) for name in SUMS}
    out |= {name: np.full((max_lag, width, width), np.inf if name.endswith("min") else -np.inf) for name in BOUNDS}
    for lag in range(1, max_lag + 1):
        rows = min(own, len(values) - lag)
        if rows <= 0:
            break
        x, y, has_x, has_y = filled[:rows], filled[lag : lag + rows], known[:rows], known[lag : lag + rows]
        sides = {"n": (has_x, has_y), "x": (x, has_y), "y": (has_x, y), "xx": (x * x, has_y), "yy": (has_x, y * y), "xy": (x, y)}
        for name, (a, b) in sides.items():
            out[name][lag - 1] = a.T.astype(float) @ b.astype(float)
        both = has_x[:, :, None] & has_y[:, None, :]
        for name, side in (("x", x[:, :, None]), ("y", y[:, None, :])):
            out[f"{name}_min"][lag - 1] = np.where(both, side, np.inf).min(axis=0)
            out[f"{name}_max"][lag - 1] = np.where(both, side, -np.inf).max(axis=0)
    return out


def lagged_correlations(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], max_lag: int, chunk: Column | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """(keys, leader, follower, lag, n, corr) for every ordered pair of ``cols`` and every lag up to ``max_lag`` rows.

    ``leader`` is taken at a row and ``follower`` ``lag`` rows later in ``order``. ``n`` counts the pairs of rows that hold
    both; ``corr`` is Pearson's over them, null for fewer than two or if either side never changes. Pairs and lags that no
    two rows of a series can have may be missing. ``chunk`` numbers the rows of long series in parts.
    """
    keys, cols, block_rows = list(keys), list(cols), max(block_rows, max_lag)
    numbered = row_positions(df.select(*keys, order, *cols), keys, order, chunk, "_position")
    # Values are taken from their series' mean, so that the sums of squares keep their precision.
    means = df.groupBy(*keys).agg(*[F.avg(c).alias(f"_mean_{c}") for c in cols])
    centred = numbered.join(means, keys).select(*keys, "_position", *[(F.col(c) - F.col(f"_mean_{c}")).alias(c) for c in cols])
    block = F.floor(F.col("_position") / block_rows)
    before = F.when((F.col("_position") % block_rows < max_lag) & (block > 0), block - 1)
    shared = centred.withColumn("_block", F.explode(F.array_compact(F.array(block, before))))

    def reduce(table: pa.Table) -> pa.Table:
        table = table.sort_by("_position")
        own = int((table["_position"].to_numpy() // block_rows == table["_block"][0].as_py()).sum())
        sums = block_sums(np.column_stack([table[c].to_numpy().astype(float) for c in cols]), own, max_lag)
        lag, leader, follower = (i.ravel() for i in np.indices(sums["n"].shape))
        names = np.array(cols, object)
        data = {k: pa.array([table[k][0].as_py()] * len(lag), table.schema.field(k).type) for k in keys}
        data |= {"leader": pa.array(names[leader]), "follower": pa.array(names[follower]), "lag": pa.array((lag + 1).astype(np.int32))}
        return pa.table(data | {name: pa.array(value.ravel()) for name, value in sums.items()})

    fields = [f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys] + ["leader string", "follower string", "lag int"]
    parts = shared.groupBy(*keys, "_block").applyInArrow(reduce, ", ".join([*fields, *(f"{name} double" for name in (*SUMS, *BOUNDS))]))
    total = parts.groupBy(*keys, "leader", "follower", "lag").agg(
        *[F.sum(name).alias(name) for name in SUMS], *[(F.min(name) if name.endswith("min") else F.max(name)).alias(name) for name in BOUNDS]
    )
    spread = lambda side: F.col("n") * F.col(side * 2) - F.col(side) * F.col(side)
    corr = F.try_divide(F.col("n") * F.col("xy") - F.col("x") * F.col("y"), F.sqrt(spread("x")) * F.sqrt(spread("y")))
    changes = (F.col("n") >= 2) & (F.col("x_min") < F.col("x_max")) & (F.col("y_min") < F.col("y_max"))
    return total.select(*keys, "leader", "follower", "lag", F.col("n").cast("long").alias("n"), F.when(changes, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))
