"""Curation of raw readings: validation, repeats and corrections."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .joins import sized_broadcast, stored

READING_KEYS = ("meter_id", "building_id", "ts", "received_at")
# Readings that one task sorts. Shuffled they take some 16 bytes each, but over 100 in memory, so parts that suit the shuffle would spill.
TASK_READINGS = 1_000_000


def reject_reason(required: Sequence[str]) -> Column:
    """Name of the first required column that is null, or null for a valid row."""
    expr = F.lit(None).cast("string")
    for name in reversed(list(required)):
        expr = F.when(F.col(name).isNull(), F.lit(f"null {name}")).otherwise(expr)
    return expr


def required_present(required: Sequence[str]) -> Column:
    """True when every required column is non-null (a plain conjunction the scan can use)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & F.col(name).isNotNull()
    return cond


def numbered_series(raw: DataFrame) -> DataFrame:
    """The series of ``raw``: each meter_id, building_id and meter once, with two numbers that stand for these texts.

    ``series`` rises with meter, building and meter type. ``meter_idx`` is the same for all series of a meter, and ``n_rows``
    counts the series' rows. The table is stored, so that its numbers stay as they are.
    """
    known = raw.filter(F.col("meter_id").isNotNull() & F.col("building_id").isNotNull())
    texts = known.groupBy("meter_id", "building_id", "meter").agg(F.count(F.lit(1)).alias("n_rows"))
    rising = texts.orderBy("meter_id", "building_id", "meter").withColumn("series", F.monotonically_increasing_id())
    numbered = rising.withColumn("meter_idx", F.min("series").over(Window.partitionBy("meter_id")))
    return stored(numbered.select("series", "meter_idx", "meter_id", "building_id", "meter", "n_rows"), "series")


def distinct_in_batches(rows: DataFrame) -> DataFrame:
    """``rows`` without those that are equal to another one of the same batch: fewer repeats are shuffled, with hardly any memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            different = pa.Table.from_batches([batch]).group_by(batch.schema.names).aggregate([])
            yield from [batch] if len(different) == len(batch) else different.select(batch.schema.names).to_batches()

    return rows.mapInArrow(run, rows.schema)


def latest_in_batches(rows: DataFrame) -> DataFrame:
    """``rows`` of meter_idx, ts, received_at, kwh, series and n_versions without those that a later version in the same batch replaces.

    It thins out readings that were sent again and again before they are shuffled, and holds no more than a batch in memory.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            meter, ts, received, series, versions = (batch.column(i).cast(pa.int64()).to_numpy() for i in (0, 1, 2, 4, 5))
            if len(np.unique(ts * 1_000_003 + meter)) == len(ts):  # no two rows of a reading
                yield batch
                continue
            kwh = batch.column(3)
            order = np.lexsort((series, kwh.to_numpy(zero_copy_only=False), kwh.is_valid().to_numpy(zero_copy_only=False), received, ts, meter))
            first = np.flatnonzero(np.append(True, (np.diff(meter[order]) != 0) | (np.diff(ts[order]) != 0)))
            best = order[np.append(first[1:], len(order)) - 1]
            kept = batch.take(pa.array(best)).columns
            yield pa.RecordBatch.from_arrays([*kept[:5], pa.array(np.add.reduceat(versions[order], first))], schema=batch.schema)

    return rows.mapInArrow(run, rows.schema)


def latest_numbered(raw: DataFrame, chunk: Column) -> DataFrame:
    """The rows of :func:`latest_readings`, with ``chunk`` (a function of ``ts``, such as its month) and a number per meter.

    The output is clustered by that number, ``meter_idx``, and ``_chunk``, so chunked series operators that follow
    (interpolation, next value) reuse that partitioning instead of shuffling the readings again.

    Readings are shuffled once, with numbers in place of their three texts, and sorted only after that, in parts that
    fit into a task's memory, however many readings there are. This pays for whole histories, as it takes one more pass over
    the texts.
    """
    series = numbered_series(raw)
    n_rows = series.agg(F.sum("n_rows")).first()[0] or 0
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, -(-n_rows // TASK_READINGS))
    texts = series.select(F.col("meter_id").alias("_m"), F.col("building_id").alias("_b"), F.col("meter").alias("_t"), "series", "meter_idx")
    same = (F.col("meter_id") == F.col("_m")) & (F.col("building_id") == F.col("_b")) & F.col("meter").eqNullSafe(F.col("_t"))
    rows = raw.filter(required_present(READING_KEYS)).join(sized_broadcast(texts), same)
    rows = latest_in_batches(rows.select("meter_idx", "ts", "received_at", "kwh", "series", F.lit(1).cast("long").alias("n_versions")))
    keys = ["meter_idx", "_chunk", "ts"]
    # The greatest series is that of the greatest building and meter type.
    best = F.max(F.struct("received_at", "kwh", "series")).alias("_best")
    dealt = rows.withColumn("_chunk", chunk).repartition(parts, "meter_idx", "_chunk")
    latest = dealt.groupBy(*keys).agg(best, F.sum("n_versions").alias("n_versions")).select(*keys, "_best.*", "n_versions")
    named = latest.join(sized_broadcast(series.drop("meter_idx", "n_rows")), "series")
    return named.select("meter_id", "ts", "building_id", "meter", "kwh", "received_at", "n_versions", "meter_idx", "_chunk")


def latest_readings(raw: DataFrame, with_versions: bool = True, extra_keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``(meter_id, ts)``: the latest-received version wins.

    Among versions sharing the latest ``received_at`` the greatest non-null
    ``kwh`` wins (null only when all are null), then the greatest building
    and meter type, so the choice is deterministic; the other columns come
    from the winning row. ``n_versions`` counts every raw row of the reading.

    The winner is a maximum, so Spark combines versions before the shuffle: a
    reading re-sent millions of times costs one row per map task. The map
    side also leaves each task's rows in order of meter and time, which makes
    the one shuffle several times smaller than that of unordered rows. Rows with a null key column
    are dropped; ``split_rejects`` reports them. ``extra_keys`` keep
    separate winners per value (for example per batch).
    """
    valid = raw.filter(required_present(READING_KEYS))
    keys = ["meter_id", "ts", *extra_keys]
    # Nulls are the least values of a struct's fields, so a kWh beats null.
    aggs = [F.max(F.struct("received_at", "kwh", "building_id", "meter")).alias("_best")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("n_versions"))
    latest = valid.groupBy(*keys).agg(*aggs)
    cols = ["meter_id", "ts", *extra_keys, *[F.col(f"_best.{c}").alias(c) for c in ("building_id", "meter", "kwh", "received_at")]]
    if with_versions:
        cols.append("n_versions")
    return latest.select(*cols)


def split_rejects(raw: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``raw`` into accepted rows and rejected rows with a ``reason`` column."""
    reason = reject_reason(required)
    tagged = raw.withColumn("reason", reason)
    return tagged.filter(F.col("reason").isNull()).drop("reason"), tagged.filter(F.col("reason").isNotNull())


def collapse_mean(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Collapse rows sharing ``keys``: each measure becomes the mean of its non-null values."""
    return df.groupBy(*keys).agg(*[F.avg(m).alias(m) for m in measures])
