"""Meter-reading jobs: curation, quality reports, profiles and load shapes.

All jobs start from curated readings: one row per ``(meter_id, ts)``, the
latest-received version winning (see ``operators.curate.latest_readings``).
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import weekday0
from ..operators.curate import READING_KEYS, distinct_in_batches, latest_numbered, latest_readings, split_rejects
from ..operators.joins import input_bytes, join_dimension, sized_broadcast
from ..operators.series import interpolate, month_chunk, next_value, scale_by_bounds
from ..session import output_dir
from ..sources.tables import read_partitions, read_table, write_table

# Bytes of the readings' files behind one task of a shuffle of whole rows: they are then sorted in memory.
TASK_BYTES = 6 * 1024 * 1024

# Curated readings in SQL: latest received_at wins, then the greatest kwh.
CURATED_READINGS_CTE = """
curated AS (
  SELECT meter_id, ts, building_id, meter, kwh, received_at, n_versions FROM (
    SELECT *, count(*) OVER (PARTITION BY meter_id, ts) AS n_versions,
           row_number() OVER (PARTITION BY meter_id, ts
                              ORDER BY received_at DESC, kwh DESC NULLS LAST) AS rk
    FROM meter_readings
    WHERE meter_id IS NOT NULL AND building_id IS NOT NULL AND ts IS NOT NULL AND received_at IS NOT NULL
  ) WHERE rk = 1
)"""



def _interpolated_cte(source: str) -> str:
    """SQL windows filling ``kwh`` of ``source`` by row position per meter."""
    return f""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS i FROM {source}
),
neighbours AS (
  SELECT *,
    last_value(kwh IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN kwh IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pi,
    first_value(kwh IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN kwh IS NOT NULL THEN i END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY ts
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ni
  FROM numbered
),
interpolated AS (
  SELECT *, coalesce(kwh, pv + (nv - pv) * CAST(i - pi AS DOUBLE) / nullif(ni - pi, 0), pv) AS kwh_filled
  FROM neighbours
)"""


INTERPOLATED_READINGS_CTE = CURATED_READINGS_CTE + _interpolated_cte("curated")

INGEST_METER_READINGS_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT meter_id, ts, building_id, meter, kwh, received_at, n_versions FROM curated"""

BUILDING_TOTAL_LOAD_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT building_id, meter, ts, coalesce(sum(kwh), 0.0) AS total_kwh, count(*) AS n_meters,
       count(*) - count(kwh) AS n_null
FROM curated GROUP BY building_id, meter, ts"""

INTERPOLATE_READINGS_SQL = f"""WITH {INTERPOLATED_READINGS_CTE}
SELECT meter_id, ts, kwh, kwh_filled, (kwh IS NULL AND kwh_filled IS NOT NULL) AS is_imputed
FROM interpolated"""

SCALED_READINGS_SQL = f"""WITH {CURATED_READINGS_CTE},
b AS (SELECT meter_id, min(kwh) AS lo, max(kwh) AS hi FROM curated GROUP BY meter_id)
SELECT c.meter_id, c.ts,
       CASE WHEN c.kwh IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0 ELSE (c.kwh - b.lo) / (b.hi - b.lo) END
         AS kwh_scaled
FROM curated c JOIN b USING (meter_id)"""

MASK_LOW_READINGS_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT meter_id, ts, CASE WHEN kwh >= 5 THEN kwh END AS kwh_masked FROM curated"""

METER_COMPLETENESS_CHECK_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT meter_id, count(*) AS n_rows, count(*) - count(kwh) AS n_null, count(kwh) = 0 AS all_null
FROM curated GROUP BY meter_id HAVING count(*) - count(kwh) > 0"""

METER_GAP_REPORT_SQL = f"""WITH {CURATED_READINGS_CTE},
g AS (
  SELECT meter_id, ts, kwh,
         date_diff('hour', ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts)) - 1 AS gap
  FROM curated
)
SELECT meter_id, min(ts) AS first_ts, max(ts) AS last_ts,
       date_diff('hour', min(ts), max(ts)) + 1 AS n_expected, count(*) AS n_present,
       date_diff('hour', min(ts), max(ts)) + 1 - count(*) AS n_absent,
       coalesce(max(gap), 0) AS longest_gap_hours, count(*) - count(kwh) AS n_null_kwh
FROM g GROUP BY meter_id"""

WEEK_PROFILE_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT meter_id, CAST(isodow(ts) - 1 AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       avg(kwh) AS mean_kwh, count(kwh) AS n
FROM curated WHERE kwh IS NOT NULL GROUP BY ALL"""

CALENDAR_PROFILE_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT meter_id, 'hour' AS part, CAST(hour(ts) AS INTEGER) AS value, avg(kwh) AS mean_kwh, count(kwh) AS n
FROM curated WHERE kwh IS NOT NULL GROUP BY ALL
UNION ALL
SELECT meter_id, 'weekday' AS part, CAST(isodow(ts) - 1 AS INTEGER) AS value, avg(kwh) AS mean_kwh, count(kwh) AS n
FROM curated WHERE kwh IS NOT NULL GROUP BY ALL"""

SITE_USAGE_LOAD_SHAPE_SQL = f"""WITH {CURATED_READINGS_CTE},
electric AS (SELECT * FROM curated WHERE meter = 'electricity'){_interpolated_cte("electric")},
elec AS (SELECT * FROM interpolated),
bounds AS (SELECT meter_id, min(kwh) AS lo, max(kwh) AS hi FROM elec GROUP BY meter_id),
scaled AS (
  SELECT e.meter_id, e.building_id, e.ts,
         CASE WHEN e.kwh_filled IS NULL THEN NULL WHEN b.hi = b.lo THEN 0.0
              ELSE (e.kwh_filled - b.lo) / (b.hi - b.lo) END AS s
  FROM elec e JOIN bounds b USING (meter_id)
  WHERE e.ts >= TIMESTAMP '2016-01-01' AND e.ts < TIMESTAMP '2017-01-01'
),
per_meter AS (
  SELECT meter_id, building_id, hour(ts) AS hour, avg(s) AS m FROM scaled GROUP BY ALL HAVING count(s) > 0
)
SELECT b.primaryspaceusage AS usage, CAST(p.hour AS INTEGER) AS hour, avg(p.m) AS mean_scaled_load,
       count(*) AS n_meters
FROM per_meter p JOIN buildings b USING (building_id)
GROUP BY ALL"""

APPROX_LOAD_QUANTILES_EXACT_N_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT building_id, meter, count(kwh) AS n FROM curated WHERE kwh IS NOT NULL GROUP BY ALL"""

LATE_READING_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM meter_readings),
e AS (
  SELECT *, date_diff('microsecond', ts, received_at) / 3600000000.0 AS delay_h,
         min(received_at) OVER (PARTITION BY meter_id, ts) AS first_received
  FROM d
)
SELECT building_id, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_h > 72) AS n_late, max(delay_h) AS max_delay_h,
       count(*) FILTER (WHERE received_at > first_received) AS n_corrections
FROM e GROUP BY ALL"""

PORTFOLIO_MONTHLY_ENERGY_SQL = f"""WITH {CURATED_READINGS_CTE}
SELECT c.building_id, c.meter, CAST(date_trunc('month', c.ts) AS DATE) AS month, b.primaryspaceusage AS usage,
       coalesce(sum(c.kwh), 0.0) AS kwh_total, count(c.kwh) AS n_hours,
       CASE WHEN b.sqm IS NULL OR b.sqm = 0 THEN NULL ELSE coalesce(sum(c.kwh), 0.0) / b.sqm END AS kwh_per_sqm
FROM curated c LEFT JOIN buildings b USING (building_id)
GROUP BY c.building_id, c.meter, month, b.primaryspaceusage, b.sqm"""


def curated_readings(spark: SparkSession, source: str, with_versions: bool = False, chunked: bool = False) -> DataFrame:
    """Curated readings straight from the raw table under ``source``.

    ``chunked`` adds the month chunk ``_chunk`` and a number for each meter,
    ``meter_idx``, and clusters the rows by both, ready for the chunked
    series operators.
    """
    latest = latest_numbered(read_table(spark, source, "meter_readings"), month_chunk("ts"))
    unwanted = [] if with_versions else ["n_versions"]
    return latest.drop(*unwanted, *([] if chunked else ["meter_idx", "_chunk"]))


def _month(ts: str) -> F.Column:
    return F.trunc(F.col(ts).cast("date"), "month")


def ingest_meter_readings(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Validate, resolve repeats and corrections, and write the curated readings.

    Rows with a null key go to a quarantine table with the reason. The
    curated table is partitioned by month of ``ts``; with dynamic partition
    overwrite a rerun replaces only the months present in the input.
    """
    target = target or output_dir(spark, "curated_meter_readings", source)
    raw = read_table(spark, source, "meter_readings")
    _, rejected = split_rejects(raw, READING_KEYS)
    write_table(rejected, f"{target}/quarantine", mode="overwrite")
    curated = latest_readings(raw, with_versions=True).withColumn("month", _month("ts"))
    write_table(curated, f"{target}/readings", partition_by=["month"])
    out = read_partitions(spark, f"{target}/readings", curated, "month", raw.select(_month("ts")))
    return out.select("meter_id", "ts", "building_id", "meter", "kwh", "received_at", "n_versions")


def building_total_load(spark: SparkSession, source: str) -> DataFrame:
    """Total energy of each building's meters of one type per hour; all-null hours count zero."""
    cur = curated_readings(spark, source)
    return cur.groupBy("building_id", "meter", "ts").agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("total_kwh"),
        F.count(F.lit(1)).alias("n_meters"),
        F.count_if(F.col("kwh").isNull()).alias("n_null"),
    )


def interpolated_readings(cur: DataFrame, with_bounds: bool = False) -> DataFrame:
    """Chunked curated readings with ``kwh_filled`` (row-position interpolation per meter)."""
    return interpolate(cur, ["meter_idx"], "ts", ["kwh"], chunk="_chunk", with_bounds=with_bounds)


def interpolate_readings(spark: SparkSession, source: str) -> DataFrame:
    """Fill missing readings of each meter in row position, flagging imputed rows."""
    filled = interpolated_readings(curated_readings(spark, source, chunked=True))
    return filled.select(
        "meter_id", "ts", "kwh", "kwh_filled",
        (F.col("kwh").isNull() & F.col("kwh_filled").isNotNull()).alias("is_imputed"),
    )


def scaled_readings(spark: SparkSession, source: str) -> DataFrame:
    """Min-max scale each meter's readings over its whole history."""
    cur = curated_readings(spark, source)
    bounds = cur.groupBy("meter_id").agg(F.min("kwh").alias("lo"), F.max("kwh").alias("hi"))
    return cur.join(bounds, "meter_id").select(
        "meter_id", "ts", scale_by_bounds(F.col("kwh"), F.col("lo"), F.col("hi")).alias("kwh_scaled")
    )


def mask_low_readings(spark: SparkSession, source: str, floor: float = 5.0) -> DataFrame:
    """Blank readings below ``floor`` kWh as implausible; rows are kept."""
    cur = curated_readings(spark, source)
    return cur.select("meter_id", "ts", F.when(F.col("kwh") >= F.lit(floor), F.col("kwh")).alias("kwh_masked"))


def meter_completeness_check(spark: SparkSession, source: str, fail_on_empty: bool = False) -> DataFrame:
    """Meters with missing readings, and whether each is wholly empty.

    With ``fail_on_empty`` the job raises when any meter has no reading at all.
    """
    cur = curated_readings(spark, source)
    report = (
        cur.groupBy("meter_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("kwh").isNull()).alias("n_null"))
        .filter(F.col("n_null") > 0)
        .withColumn("all_null", F.col("n_null") == F.col("n_rows"))
    )
    if fail_on_empty:
        empty = report.filter("all_null").select("meter_id").limit(20).collect()
        if empty:
            names = ", ".join(r.meter_id for r in empty)
            raise ValueError(f"meters with no readings at all: {names}")
    return report


def meter_gap_report(spark: SparkSession, source: str) -> DataFrame:
    """Expected versus delivered hours per meter and the longest run of absent hours."""
    cur = curated_readings(spark, source, chunked=True).select("meter_id", "meter_idx", "ts", "kwh", "_chunk")
    with_next = next_value(cur, ["meter_idx"], "ts", ["ts"], chunk="_chunk")
    gap = F.timestamp_diff("HOUR", F.col("ts"), F.col("next_ts")) - 1
    per_meter = with_next.groupBy("meter_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("n_present"),
        F.coalesce(F.max(gap), F.lit(0)).cast("long").alias("longest_gap_hours"),
        F.count_if(F.col("kwh").isNull()).alias("n_null_kwh"),
    )
    expected = (F.timestamp_diff("HOUR", F.col("first_ts"), F.col("last_ts")) + 1).cast("long")
    return per_meter.select(
        "meter_id", "first_ts", "last_ts", expected.alias("n_expected"), "n_present",
        (expected - F.col("n_present")).alias("n_absent"), "longest_gap_hours", "n_null_kwh",
    )


def _week_cells(cur: DataFrame) -> DataFrame:
    return (
        cur.filter(F.col("kwh").isNotNull())
        .groupBy("meter_id", weekday0("ts").alias("weekday"), F.hour("ts").cast("int").alias("hour"))
        .agg(F.sum("kwh").alias("_sum"), F.count(F.lit(1)).alias("n"))
    )


def week_profile(spark: SparkSession, source: str) -> DataFrame:
    """Mean load of each meter per weekday (Monday = 0) and hour: 168 cells."""
    cells = _week_cells(curated_readings(spark, source))
    return cells.select("meter_id", "weekday", "hour", (F.col("_sum") / F.col("n")).alias("mean_kwh"), "n")


def calendar_profile(spark: SparkSession, source: str) -> DataFrame:
    """Mean load of each meter by hour of day and by weekday.

    The readings are aggregated once into weekday-by-hour sums and counts;
    both profiles are rolled up from that small table.
    """
    cells = _week_cells(curated_readings(spark, source)).cache()
    parts = []
    for part in ("hour", "weekday"):
        parts.append(
            cells.groupBy("meter_id", F.col(part).alias("value"))
            .agg(F.sum("_sum").alias("_sum"), F.sum("n").alias("n"))
            .select("meter_id", F.lit(part).alias("part"), "value", (F.col("_sum") / F.col("n")).alias("mean_kwh"), "n")
        )
    return parts[0].unionByName(parts[1])


def site_usage_load_shape(
    spark: SparkSession,
    source: str,
    sites: list[str] | None = None,
    start: str = "2016-01-01",
    end: str = "2016-12-31",
) -> DataFrame:
    """Typical hourly load shape of each building use at the chosen sites.

    Electricity meters are interpolated and min-max scaled over their whole
    history, then cut to the ``[start, end]`` window of days (end day whole).
    Each meter's hourly means are averaged without weights per usage.
    """
    buildings = read_table(spark, source, "buildings")
    cur = curated_readings(spark, source, chunked=True).filter(F.col("meter") == "electricity")
    if sites is not None:
        chosen = buildings.filter(F.col("site_id").isin(list(sites))).select("building_id")
        cur = cur.join(sized_broadcast(chosen), "building_id", "left_semi")
    filled = interpolated_readings(cur, with_bounds=True)
    lo, hi = F.to_timestamp_ntz(F.lit(start)), F.to_timestamp_ntz(F.lit(end)) + F.expr("INTERVAL 1 DAY")
    windowed = filled.filter((F.col("ts") >= lo) & (F.col("ts") < hi)).withColumn(
        "s", scale_by_bounds(F.col("kwh_filled"), F.col("kwh_min"), F.col("kwh_max"))
    )
    per_meter = (
        windowed.groupBy("meter_id", "building_id", F.hour("ts").cast("int").alias("hour"))
        .agg(F.avg("s").alias("m"))
        .filter(F.col("m").isNotNull())
    )
    usage = buildings.select("building_id", F.col("primaryspaceusage").alias("usage"))
    return (
        join_dimension(per_meter, usage, "building_id")
        .groupBy("usage", "hour")
        .agg(F.avg("m").alias("mean_scaled_load"), F.count(F.lit(1)).alias("n_meters"))
    )


def approx_load_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of hourly kWh per building and meter type.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    combined map-side and a building with a huge share of the rows does not
    need an exact sort. Its rank error is at most ``n / accuracy``.
    """
    cur = curated_readings(spark, source).filter(F.col("kwh").isNotNull())
    q = F.percentile_approx("kwh", [0.05, 0.5, 0.95], accuracy)
    return cur.groupBy("building_id", "meter").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "building_id", "meter", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def approx_active_meters(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct meters reporting per site and day.

    Meters are counted per building first with a mergeable sketch; sites are
    attached afterwards through the building dimension.
    """
    raw = read_table(spark, source, "meter_readings").filter(F.col("kwh").isNotNull())
    sites = read_table(spark, source, "buildings").select("building_id", "site_id")
    keyed = join_dimension(raw.select("building_id", "meter_id", "ts"), sites, "building_id", "left")
    return keyed.groupBy("site_id", F.col("ts").cast("date").alias("day")).agg(
        F.approx_count_distinct("meter_id", rsd).alias("approx_meters")
    )


def late_reading_report(spark: SparkSession, source: str) -> DataFrame:
    """Arrival delays and corrections per building and month of measurement.

    Exact repeats are dropped in batches first, so a reading sent many times
    hardly adds to the shuffle. The rows are then clustered once by
    ``(meter_id, ts)``, in parts that a task can sort in memory: dropping the
    other repeats, counting versions per arrival time and the window over each
    reading's few arrival times (marking those after the earliest) group on
    supersets of that key, so none shuffles again. Only the small per-arrival
    counts are shuffled for the roll-up by month.
    """
    raw = read_table(spark, source, "meter_readings")
    parts = max((input_bytes(raw) or 0) // TASK_BYTES, spark.sparkContext.defaultParallelism)
    raw = distinct_in_batches(raw).repartition(parts, "meter_id", "ts").distinct()
    delay = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at")) / F.lit(3.6e9)
    by_arrival = raw.groupBy("building_id", "meter_id", "ts", "received_at").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(delay > 72).alias("n_late"), F.max(delay).alias("max_delay_h")
    )
    first = F.min("received_at").over(Window.partitionBy("meter_id", "ts"))
    flagged = by_arrival.withColumn(
        "n_corr", F.when(F.col("received_at") > first, F.col("n")).otherwise(F.lit(0))
    )
    return flagged.groupBy("building_id", _month("ts").alias("month")).agg(
        F.sum("n").cast("long").alias("n_rows"),
        F.sum("n_late").cast("long").alias("n_late"),
        F.max("max_delay_h").alias("max_delay_h"),
        F.sum("n_corr").cast("long").alias("n_corrections"),
    )


def portfolio_monthly_energy(spark: SparkSession, source: str) -> DataFrame:
    """Monthly energy and intensity per building and meter type.

    Readings are summed per building, meter type and month before the
    building dimension is attached, so the join sees one row per month.
    """
    cur = curated_readings(spark, source)
    monthly = cur.groupBy("building_id", "meter", _month("ts").alias("month")).agg(
        F.coalesce(F.sum("kwh"), F.lit(0.0)).alias("kwh_total"), F.count("kwh").alias("n_hours")
    )
    dims = read_table(spark, source, "buildings").select("building_id", F.col("primaryspaceusage").alias("usage"), "sqm")
    joined = join_dimension(monthly, dims, "building_id", "left")
    per_sqm = F.when(F.col("sqm").isNull() | (F.col("sqm") == 0), F.lit(None).cast("double")).otherwise(
        F.col("kwh_total") / F.col("sqm")
    )
    return joined.select("building_id", "meter", "month", "usage", "kwh_total", "n_hours", per_sqm.alias("kwh_per_sqm"))
