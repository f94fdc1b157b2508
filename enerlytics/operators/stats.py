"""Descriptive statistics: exact quantiles, histograms, box plots and profiles.

Exact quantiles avoid gathering a group's values in one task. An approximate
sketch gives a narrow range of values around each wanted quantile, rows are
counted per range, and only the values of the ranges that hold a wanted order
statistic are shuffled and ranked. The answer is exact whatever the sketch
error; the sketch only decides how much work the last step does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .joins import sized_broadcast

_KEY = "_grp"

#: Copies of a looked-up row when it cannot be broadcast, so that a hot key's rows spread over as many tasks.
SALTS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (null is a group)."""
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def lookup_join(rows: DataFrame, small: DataFrame, keys: Sequence[str], spread: Sequence[str]) -> DataFrame:
    """Give each row the row of ``small`` with its ``keys``; ``small`` has one row per key.

    Beyond the broadcast limit ``small`` is copied and the rows of a key are spread by a hash of ``spread``,
    so that few keys still fill many tasks.
    """
    hinted = sized_broadcast(small)
    if hinted is not small:
        return null_safe_join(rows, hinted, keys)
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(SALTS)).cast("int"))
    return null_safe_join(salted, copies, [*keys, "_salt"]).drop("_salt")


def _with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = list(keys)
    if keys:
        return df, keys
    return df.withColumn(_KEY, F.lit(0)), [_KEY]


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, qs: Sequence[float], names: Sequence[str], buckets: int = 10_000
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per key (position ``q*(n-1)``).

    Returns the keys, ``n`` (non-null values) and one column per quantile,
    named by ``names``. Null keys form their own group. The sketch tells ``buckets``
    equal parts of a key apart, and about four of them are ranked for each quantile.
    """
    df, gkeys = _with_group(df, keys)
    vals = df.select(*gkeys, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    splits = sorted({min(max(q + side * 2 / buckets, 0.0), 1.0) for q in qs for side in (-1, 1)})
    stats = vals.groupBy(*gkeys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", splits, buckets).alias("bnds")
    )
    bucketed = lookup_join(vals, stats.select(*gkeys, "bnds"), gkeys, ["v"]).select(
        *gkeys, "v", F.size(F.filter("bnds", lambda b: b < F.col("v"))).alias("b")
    )
    per_bucket = bucketed.groupBy(*gkeys, "b").agg(F.count(F.lit(1)).alias("bn"))
    running = Window.partitionBy(*gkeys).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("end", F.sum("bn").over(running) - 1).withColumn(
        "start", F.col("end") - F.col("bn") + 1
    )
    targets = stats.select(
        *gkeys, "n",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("qi"), (F.lit(float(q)) * (F.col("n") - 1)).alias("p")) for i, q in enumerate(qs)])
        ).alias("t"),
    ).select(*gkeys, "n", "t.qi", "t.p")
    targets = targets.select(
        *gkeys, "n", "qi", "p",
        F.explode(F.array_distinct(F.array(F.floor("p").cast("long"), F.ceil("p").cast("long")))).alias("pos"),
    )
    located = null_safe_join(targets, per_bucket, gkeys).filter(F.col("pos").between(F.col("start"), F.col("end")))
    needed = located.select(*gkeys, "b").distinct()
    ranked = lookup_join(bucketed, needed, gkeys + ["b"], ["v"]).groupBy(*gkeys, "b", "v").agg(F.count(F.lit(1)).alias("c"))
    in_bucket = Window.partitionBy(*gkeys, "b").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("hi_rank", F.sum("c").over(in_bucket) - 1).withColumn(
        "lo_rank", F.col("hi_rank") - F.col("c") + 1
    )
    picked = null_safe_join(located.select(*gkeys, "b", "start", "qi", "p", "pos", "n"), ranked, gkeys + ["b"]).filter(
        (F.col("pos") - F.col("start")).between(F.col("lo_rank"), F.col("hi_rank"))
    )
    per_q = picked.groupBy(*gkeys, "n", "qi", "p").agg(
        F.min_by("v", "pos").alias("v_lo"), F.max_by("v", "pos").alias("v_hi")
    )
    frac = F.col("p") - F.floor("p")
    per_q = per_q.withColumn("qv", F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * frac)
    wide = per_q.groupBy(*gkeys, "n").pivot("qi", list(range(len(qs)))).agg(F.first("qv"))
    out = wide.select(*gkeys, "n", *[F.col(str(i)).alias(name) for i, name in enumerate(names)])
    return out.drop(_KEY) if not keys else out


def group_stats(df: DataFrame, keys: Sequence[str], value: str, median: bool = True) -> DataFrame:
    """Count, mean, sample standard deviation (null below two values) and median per key."""
    df, gkeys = _with_group(df, keys)
    base = df.groupBy(*gkeys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"),
        F.when(F.count(value) >= 2, F.stddev_samp(value)).alias("std"),
    )
    if median:
        med = exact_quantiles(df, gkeys, value, [0.5], ["median"]).drop("n")
        base = null_safe_join(base, med, gkeys, "left")
    return base.drop(_KEY) if not keys else base


def histogram_bounds(df: DataFrame, keys: Sequence[str], value: str, bins: int) -> DataFrame:
    """Per-key ``lo``, ``hi`` (a constant range widens to ±0.5), count and mean of ``value``."""
    agg = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.count(F.lit(1)).alias("total"),
        F.avg(value).alias("mean"),
    )
    same = F.col("_mn") == F.col("_mx")
    return agg.select(
        *keys, "total", "mean",
        F.when(same, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("lo"),
        F.when(same, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("hi"),
        F.lit(int(bins)).alias("bins"),
    )


def bin_edge(i: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Left edge of bin ``i`` of ``bins`` equal bins over ``[lo, hi]`` (the last edge is ``hi``)."""
    return F.when(i >= bins, hi).otherwise(lo + i * ((hi - lo) / bins))


def bin_index(v: Column, lo: Column, hi: Column, bins: Column) -> Column:
    """Bin of ``v``: bins are closed on the left and the last also on the right.

    A first guess from the scaled value is corrected against the computed
    edges, so a value on an edge falls in the bin that edge opens.
    """
    guess = F.least(F.greatest(F.floor((v - lo) * bins / (hi - lo)).cast("int"), F.lit(0)), bins - 1)
    down = F.when((guess > 0) & (v < bin_edge(guess, lo, hi, bins)), guess - 1).otherwise(guess)
    return F.when((down < bins - 1) & (v >= bin_edge(down + 1, lo, hi, bins)), down + 1).otherwise(down)


def histogram(df: DataFrame, keys: Sequence[str], value: str, bins: int, with_empty: bool = True) -> DataFrame:
    """Equal-width histogram of ``value`` per key over the key's own range.

    Returns keys, ``bin``, ``lower``, ``upper``, ``n``, ``density`` (``n / (N * width)``)
    and ``mean`` of all the key's values.
    """
    keys = list(keys)
    bounds = histogram_bounds(df, keys, value, bins)
    lo, hi, nb = F.col("lo"), F.col("hi"), F.col("bins")
    vals = null_safe_join(df.select(*keys, value).filter(F.col(value).isNotNull()), sized_broadcast(bounds), keys)
    counts = vals.groupBy(*keys, bin_index(F.col(value), lo, hi, nb).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    if with_empty:
        grid = bounds.select(*keys, F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
        cells = null_safe_join(grid, counts, keys + ["bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    else:
        cells = counts
    cells = null_safe_join(cells, bounds, keys)
    b = F.col("bin")
    lower, upper = bin_edge(b, lo, hi, nb), bin_edge(b + 1, lo, hi, nb)
    return cells.select(
        *keys, b.cast("int").alias("bin"), lower.alias("lower"), upper.alias("upper"), F.col("n"),
        (F.col("n") / (F.col("total") * (upper - lower))).alias("density"), F.col("mean"),
    )


def box_stats(df: DataFrame, keys: Sequence[str], value: str, whis: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whis * iqr`` of the box) and outlier count."""
    keys = list(keys)
    q = exact_quantiles(df, keys, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    vals = null_safe_join(df.select(*keys, value).filter(F.col(value).isNotNull()), sized_broadcast(q), keys)
    v = F.col(value)
    low_fence = F.col("q1") - F.lit(whis) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(whis) * F.col("iqr")
    whiskers = vals.groupBy(*keys, "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"), F.max(F.when(v <= high_fence, v)).alias("whisker_high")
    )
    with_w = null_safe_join(vals.select(*keys, value), sized_broadcast(whiskers), keys)
    outliers = with_w.groupBy(*keys).agg(
        F.count_if((v < F.col("whisker_low")) | (v > F.col("whisker_high"))).alias("n_outliers")
    )
    return null_safe_join(whiskers, outliers, keys)


def null_profile(df: DataFrame) -> DataFrame:
    """Type, null count and null percentage of every column, from one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    types = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = counts.unpivot("_rows", df.columns, "column_name", "n_null")
    return long.select(
        "column_name", F.element_at(types, F.col("column_name")).alias("data_type"), "n_null",
        (F.lit(100.0) * F.col("n_null") / F.col("_rows")).alias("null_pct"),
    )


def numeric_columns(schema: T.StructType) -> list[str]:
    """Names of the integer and floating-point columns of ``schema``."""
    kinds = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in schema.fields if isinstance(f.dataType, kinds)]


def text_columns(schema: T.StructType) -> list[str]:
    """Names of the string columns of ``schema``."""
    return [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each column, one row per column."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    base = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"]).drop("n")
    out = base.join(quart, "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count per column."""
    spark = df.sparkSession
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value").filter(F.col("value").isNotNull())
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    summary = freq.groupBy("column_name").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("top"),
    )
    names = spark.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(summary, "column_name", "left")
    return out.select(
        "column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.col("top.value").alias("top"), F.col("top.n").alias("freq"),
    )


def rank_by(df: DataFrame, col: str, tie: str, name: str = "rank", ascending: bool = True) -> DataFrame:
    """Rank rows of a small aggregated result by ``col`` (nulls last), ties by ``tie``."""
    order = F.col(col).asc_nulls_last() if ascending else F.col(col).desc_nulls_last()
    return df.withColumn(name, F.row_number().over(Window.orderBy(order, F.col(tie).asc_nulls_last())))
