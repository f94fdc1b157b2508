"""Order-dependent operators on keyed series.

Spark rows have no order, so every operator here takes the series ``keys``
and an ``order`` column that is unique within a key.

Long series are cut into chunks (for example calendar months) so no window
holds a whole series in one task: row numbers and running values are taken
inside each ``(keys, chunk)`` partition, and a small table with one row per
chunk carries offsets and boundary values across chunk edges. The big side
keeps its ``(keys, chunk)`` partitioning throughout, so the carry join needs
no second shuffle of the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UP = Window.unboundedPreceding
_CUR = Window.currentRow


def month_chunk(ts: str | Column) -> Column:
    """Chunk id ``yyyymm`` of a timestamp; non-decreasing in time."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 100 + F.month(c)).cast("int")


def with_chunk(df: DataFrame, chunk: Column | str | None) -> DataFrame:
    """``df`` with the ``_chunk`` column: computed from ``chunk``, kept when ``chunk`` is ``"_chunk"``, 0 when None."""
    if isinstance(chunk, str):
        if chunk != "_chunk" or "_chunk" not in df.columns:
            raise ValueError("a chunk given by name must be an existing _chunk column")
        return df
    return df.withColumn("_chunk", chunk if chunk is not None else F.lit(0))


def _present(cols: Sequence[str]) -> Column:
    """All ``cols`` non-null.

    The carry join drops rows with a null key or chunk anyway; filtering
    them before the fork keeps both sides of the join the same plan, so
    Spark reuses one scan and shuffle of the input for both.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _running(w: Window) -> Window:
    return w.rowsBetween(_UP, _CUR)


def _before(w: Window) -> Window:
    return w.rowsBetween(_UP, -1)


def interpolate(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    chunk: Column | str | None = None,
    suffix: str = "_filled",
    with_bounds: bool = False,
) -> DataFrame:
    """Fill nulls by linear interpolation in row position.

    For rows ``i`` between known rows ``a`` and ``b`` of the same key the
    value is ``v_a + (v_b - v_a) * (i - a) / (b - a)``. Nulls after the last
    known value take that value; nulls before the first stay null. No rows
    are added and there is no gap limit. Each ``c`` gains ``c + suffix``;
    ``with_bounds`` also adds the per-key ``c_min`` and ``c_max`` of known
    values (which bound the filled values too).

    ``chunk`` must be non-decreasing in ``order`` within a key; pass None
    only for series with a bounded length. Pass the name ``"_chunk"`` when
    ``df`` already carries that column (see ``with_chunk``): input already
    partitioned by ``(keys, _chunk)`` is then not shuffled again.
    """
    keys = list(keys)
    part = keys + ["_chunk"]
    base = with_chunk(df, chunk).filter(_present(part))
    asc = Window.partitionBy(*part).orderBy(F.col(order).asc())
    desc = Window.partitionBy(*part).orderBy(F.col(order).desc())
    local = base.withColumn("_rn", F.row_number().over(asc))
    exprs = {}
    for c in cols:
        known_rn = F.when(F.col(c).isNotNull(), F.col("_rn"))
        exprs[f"_pv_{c}"] = F.last(c, ignorenulls=True).over(_running(asc))
        exprs[f"_pi_{c}"] = F.last(known_rn, ignorenulls=True).over(_running(asc))
        exprs[f"_nv_{c}"] = F.last(c, ignorenulls=True).over(_running(desc))
        exprs[f"_ni_{c}"] = F.last(known_rn, ignorenulls=True).over(_running(desc))
    local = local.withColumns(exprs)

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        known_rn = F.when(F.col(c).isNotNull(), F.col("_rn"))
        summary_aggs += [
            F.max(known_rn).alias(f"_lp_{c}"),
            F.max_by(F.col(c), known_rn).alias(f"_lv_{c}"),
            F.min(known_rn).alias(f"_fp_{c}"),
            F.min_by(F.col(c), known_rn).alias(f"_fv_{c}"),
            F.min(c).alias(f"_mn_{c}"),
            F.max(c).alias(f"_mx_{c}"),
        ]
    summary = local.groupBy(*part).agg(*summary_aggs)
    by_key = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc())
    by_key_desc = Window.partitionBy(*keys).orderBy(F.col("_chunk").desc())
    whole_key = Window.partitionBy(*keys)
    summary = summary.withColumn("_off", F.coalesce(F.sum("_n").over(_before(by_key)), F.lit(0)))
    carry = {}
    for c in cols:
        g_last = F.col("_off") + F.col(f"_lp_{c}")
        g_first = F.col("_off") + F.col(f"_fp_{c}")
        carry[f"_cpv_{c}"] = F.last(f"_lv_{c}", ignorenulls=True).over(_before(by_key))
        carry[f"_cpi_{c}"] = F.last(g_last, ignorenulls=True).over(_before(by_key))
        carry[f"_cnv_{c}"] = F.last(f"_fv_{c}", ignorenulls=True).over(_before(by_key_desc))
        carry[f"_cni_{c}"] = F.last(g_first, ignorenulls=True).over(_before(by_key_desc))
        if with_bounds:
            carry[f"{c}_min"] = F.min(f"_mn_{c}").over(whole_key)
            carry[f"{c}_max"] = F.max(f"_mx_{c}").over(whole_key)
    summary = summary.withColumns(carry).select(*part, "_off", *carry.keys())

    joined = local.join(summary, on=part, how="inner")
    pos = F.col("_off") + F.col("_rn")
    filled = {}
    for c in cols:
        pv = F.coalesce(F.col(f"_pv_{c}"), F.col(f"_cpv_{c}"))
        pi = F.coalesce(F.col("_off") + F.col(f"_pi_{c}"), F.col(f"_cpi_{c}"))
        nv = F.coalesce(F.col(f"_nv_{c}"), F.col(f"_cnv_{c}"))
        ni = F.coalesce(F.col("_off") + F.col(f"_ni_{c}"), F.col(f"_cni_{c}"))
        step = F.try_divide((pos - pi).cast("double"), (ni - pi).cast("double"))
        filled[f"{c}{suffix}"] = F.coalesce(F.col(c), pv + (nv - pv) * step, pv)
    out_cols = list(df.columns) + list(filled.keys())
    if with_bounds:
        out_cols += [x for c in cols for x in (f"{c}_min", f"{c}_max")]
    return joined.withColumns(filled).select(*out_cols)


def row_positions(df: DataFrame, keys: Sequence[str], order: str, chunk: Column | str | None = None, name: str = "position") -> DataFrame:
    """Add each row's place in its series, from 0. Chunks are numbered apart and shifted by the rows before them."""
    part = [*keys, "_chunk"]
    local = with_chunk(df, chunk).filter(_present(part)).withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(order)))
    before = _before(Window.partitionBy(*keys).orderBy("_chunk"))
    shift = local.groupBy(*part).agg(F.count(F.lit(1)).alias("_n")).withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return local.join(shift, part).withColumn(name, F.col("_off") + F.col("_rn") - 1).select(*df.columns, name)


def next_value(
    df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str], chunk: Column | str | None = None,
    prefix: str = "next_",
) -> DataFrame:
    """Add the following row's value of each column within a key (``lead(c, 1)``).

    With ``chunk`` the last row of a chunk reads the first row of the next
    chunk through a one-row-per-chunk carry table.
    """
    keys = list(keys)
    part = keys + ["_chunk"]
    base = with_chunk(df, chunk)
    if chunk is not None:
        base = base.filter(_present(part))
    asc = Window.partitionBy(*part).orderBy(F.col(order).asc())
    local = base.withColumns({"_rn": F.row_number().over(asc), **{f"_ld_{c}": F.lead(c, 1).over(asc) for c in cols}})
    if chunk is None:
        return local.withColumns({f"{prefix}{c}": F.col(f"_ld_{c}") for c in cols}).select(
            *df.columns, *[f"{prefix}{c}" for c in cols]
        )
    first_row = F.struct(*[F.col(c).alias(c) for c in cols])
    summary = local.groupBy(*part).agg(F.max("_rn").alias("_last_rn"), F.min_by(first_row, F.col("_rn")).alias("_first"))
    nxt = Window.partitionBy(*keys).orderBy(F.col("_chunk").asc())
    summary = summary.withColumn("_next_first", F.lead("_first", 1).over(nxt)).select(*part, "_last_rn", "_next_first")
    joined = local.join(summary, on=part, how="inner")
    is_last = F.col("_rn") == F.col("_last_rn")
    return joined.withColumns(
        {f"{prefix}{c}": F.when(is_last, F.col(f"_next_first.{c}")).otherwise(F.col(f"_ld_{c}")) for c in cols}
    ).select(*df.columns, *[f"{prefix}{c}" for c in cols])


def scale_by_bounds(value: Column, lo: Column, hi: Column) -> Column:
    """Min-max scale ``value`` to [0, 1]; a constant series (``hi == lo``) gives 0."""
    return F.when(value.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (value - lo) / (hi - lo)
    )


def add_key_bounds(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Attach per-key ``col_min`` and ``col_max`` of non-null values.

    The bounds are a one-row-per-key aggregate (partial aggregation, no
    whole-series window) joined back on the keys.
    """
    bounds = df.groupBy(*keys).agg(F.min(col).alias(f"{col}_min"), F.max(col).alias(f"{col}_max"))
    return df.join(bounds, on=list(keys), how="left")


def previous_difference(col: str, keys: Sequence[str], order: str) -> Column:
    """``col`` minus its value on the previous row of the key; null on the first row."""
    w = Window.partitionBy(*keys).orderBy(order)
    return F.col(col) - F.lag(col, 1).over(w)
