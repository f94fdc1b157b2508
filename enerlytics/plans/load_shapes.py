"""Typical daily load shapes across all meters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import output_dir
from ..sources.tables import write_table
from .meters import curated_readings

HOURS = 24
ROLL_OVER = 99999.0
#: Clusterings tried from different starts, and the most tried while each leaves a cluster empty.
STARTS = 3
MOST_STARTS = 12


def daily_shapes(readings: DataFrame) -> DataFrame:
    """meter_id, day and ``shape``: the share of each clock hour in the day's energy.

    Only days with exactly one reading in each clock hour and a sum above 0 have a shape; null readings and register
    roll-overs count as missing. ``readings`` has one row per meter and time, and ``_chunk`` as made by the curation.
    Its ``meter_idx``, where present, spares a shuffle.
    """
    dealt = [name for name in ("meter_idx", "_chunk") if name in readings.columns]
    known = readings.filter(F.col("kwh").isNotNull() & (F.col("kwh") != ROLL_OVER))
    hour = F.hour("ts")
    days = known.groupBy("meter_id", *dealt, F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_or(F.call_function("shiftleft", F.lit(1), hour)).alias("hours"),
        F.array(*[F.sum(F.when(hour == h, F.col("kwh"))) for h in range(HOURS)]).alias("kwh"),
    ).filter((F.col("n") == HOURS) & (F.col("hours") == (1 << HOURS) - 1))
    total = F.aggregate("kwh", F.lit(0.0), lambda a, x: a + x)
    return days.withColumn("total", total).filter("total > 0").select(
        "meter_id", "day", F.transform("kwh", lambda x: x / F.col("total")).alias("shape")
    )


def cluster_shapes(days: DataFrame, k: int, seed: int = 1) -> DataFrame:
    """``days`` with ``found``, the nearest of up to ``k`` centres; the tightest of several clusterings without empty clusters."""
    points = days.withColumn("features", array_to_vector("shape")).cache()
    best = None
    for start in range(MOST_STARTS):
        model = KMeans(k=k, seed=seed + start, initSteps=5, maxIter=100, tol=1e-7, predictionCol="found").fit(points)
        used = sum(size > 0 for size in model.summary.clusterSizes)
        quality = (-used, model.summary.trainingCost)
        if best is None or quality < best[0]:
            best = quality, model
        if start + 1 >= STARTS and -best[0][0] == k:
            break
    return best[1].transform(points).drop("features")


def daily_load_clusters(spark: SparkSession, source: str, k: int = 4, target: str | None = None) -> DataFrame:
    """The typical load shape that each meter follows on each day, and how far the day is from it.

    Cluster 1 has the most days. ``target`` receives two tables: ``days``, the shape of every day, which the clustering reads
    many times, and ``clusters``, each cluster's mean shape and number of days.
    """
    target = target or output_dir(spark, "load_shapes", source)
    write_table(daily_shapes(curated_readings(spark, source, chunked=True)), f"{target}/days")
    days = spark.read.parquet(f"{target}/days")
    if days.isEmpty():
        return days.select("meter_id", "day", F.lit(1).alias("cluster"), F.lit(0.0).alias("distance"))
    found = cluster_shapes(days, k)
    means = found.groupBy("found").agg(
        F.count(F.lit(1)).alias("n_days"), F.array(*[F.avg(F.col("shape")[h]) for h in range(HOURS)]).alias("mean_shape")
    ).collect()
    means = sorted(means, key=lambda r: (-r.n_days, r.found))
    shapes = spark.createDataFrame(
        [(r.found, i + 1, r.n_days, r.mean_shape) for i, r in enumerate(means)],
        "found int, cluster int, n_days long, mean_shape array<double>",
    )
    write_table(shapes.drop("found"), f"{target}/clusters")
    apart = F.zip_with("shape", "mean_shape", lambda a, b: (a - b) * (a - b))
    return found.join(F.broadcast(shapes), "found").select(
        "meter_id", "day", "cluster", F.sqrt(F.aggregate(apart, F.lit(0.0), lambda a, x: a + x)).alias("distance")
    )
