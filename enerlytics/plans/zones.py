"""Utility-zone load jobs: station-mean temperature, training masks and the 292-term regression.

The regression follows the classic "vanilla" benchmark design for hourly
load: a trend; temperature, its square and cube; those three per hour of
day (72) and per month (36); month indicators (12) and hour-of-week
indicators (168). With the intercept that is 293 columns, of which about a
dozen are non-zero on any row, so the fit sums sparse cross-products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import hour_of_week
from ..operators.joins import sized_broadcast
from ..operators.metrics import error_metrics
from ..operators.ranking import row_number_by, sortable
from ..operators.sparse_ols import column_ranges, cross_validate_ridge, fit_sparse, nonzero, score_sparse, sparse_sums
from ..session import output_dir
from ..sources.tables import read_table, write_table

TRAIN = ("2005-01-01", "2006-12-31")
TEST_FROM = "2007-01-01"
N_TERMS = 292
PENALTIES = tuple(10.0**k for k in range(-5, 6))
FOLDS = 5

STATION_MEAN_TEMPERATURE_SQL = """
SELECT ts, avg(temp) AS station_mean, count(temp) AS n_stations FROM station_temps GROUP BY ts"""

ZONE_TRAINING_MASK_SQL = """
SELECT zone_id, ts, CASE WHEN ts < TIMESTAMP '2007-01-01 00:00:00' THEN load END AS load_train FROM zone_load"""


def station_mean_temperature(spark: SparkSession, source: str) -> DataFrame:
    """Mean of non-null temperatures across stations at each hour, with the station count."""
    temps = read_table(spark, source, "station_temps")
    return temps.groupBy("ts").agg(F.avg("temp").alias("station_mean"), F.count("temp").alias("n_stations"))


def zone_training_mask(spark: SparkSession, source: str, cutoff: str = TEST_FROM, target: str | None = None) -> DataFrame:
    """Training copy of zone loads with values from ``cutoff`` on blanked; written as CSV with a header."""
    loads = read_table(spark, source, "zone_load")
    masked = loads.select(
        "zone_id", "ts", F.when(F.col("ts") < F.to_timestamp_ntz(F.lit(cutoff)), F.col("load")).alias("load_train")
    )
    target = target or output_dir(spark, "zone_load_training", source)
    write_table(masked, target, fmt="csv")
    schema = "zone_id string, ts timestamp_ntz, load_train double"
    return spark.read.schema(schema).option("header", True).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(target)


def _in_days(ts: F.Column, start: str, end: str) -> F.Column:
    return (ts >= F.to_timestamp_ntz(F.lit(start))) & (ts < F.to_timestamp_ntz(F.lit(end)) + F.expr("INTERVAL 1 DAY"))


def vanilla_design(hours: DataFrame, temp: str = "temp", trend: str = "trend") -> F.Column:
    """The 293-entry design (intercept at 0) of one hour as an array of non-zeros.

    ``temp`` and ``trend`` should already be scaled to training bounds.
    Indices: 1 trend; 2-4 T, T², T³; 5-76 the powers by hour; 77-112 the
    powers by month; 113-124 month; 125-292 hour of week.
    """
    t = F.col(temp)
    powers = [t, t * t, t * t * t]
    hour = F.hour("ts")
    month = F.month("ts")
    entries = [nonzero(0, F.lit(1.0)), nonzero(1, F.col(trend))]
    entries += [nonzero(2 + k, p) for k, p in enumerate(powers)]
    entries += [nonzero(F.lit(5) + hour * 3 + k, p) for k, p in enumerate(powers)]
    entries += [nonzero(F.lit(77) + (month - 1) * 3 + k, p) for k, p in enumerate(powers)]
    entries += [nonzero(F.lit(113) + month - 1, F.lit(1.0)), nonzero(F.lit(125) + hour_of_week("ts"), F.lit(1.0))]
    return F.array(*entries)


def zone_design(spark: SparkSession, source: str, shifted: bool = True) -> DataFrame:
    """Zone load rows with period, scaled target and sparse design.

    Temperature is the station mean; the trend counts all its hours from 0.
    Temperature, trend and load are min-max scaled with training bounds.
    Because the model has an intercept and the scaled powers span the same
    columns, predictions equal those of the design built on raw values.
    With ``shifted`` off the temperature is only divided by its largest
    size, so that its powers stay multiples of the raw ones.
    """
    temps = station_mean_temperature(spark, source).select("ts", F.col("station_mean").alias("temp_raw"))
    temps = row_number_by(temps, [], sortable(F.col("ts"), is_timestamp=True), [], name="trend_raw")
    temps = temps.withColumn("trend_raw", (F.col("trend_raw") - 1).cast("double")).filter(F.col("temp_raw").isNotNull())
    train_hours = temps.filter(_in_days(F.col("ts"), *TRAIN))
    tb = train_hours.agg(
        F.min("temp_raw").alias("t_lo"), F.max("temp_raw").alias("t_hi"),
        F.min("trend_raw").alias("r_lo"), F.max("trend_raw").alias("r_hi"),
    )
    temp = (F.col("temp_raw") - F.col("t_lo")) / (F.col("t_hi") - F.col("t_lo"))
    if not shifted:
        temp = F.col("temp_raw") / F.greatest(F.abs("t_lo"), F.abs("t_hi"))
    temps = temps.crossJoin(F.broadcast(tb)).select(
        "ts", temp.alias("temp"),
        ((F.col("trend_raw") - F.col("r_lo")) / (F.col("r_hi") - F.col("r_lo"))).alias("trend"),
    )
    loads = read_table(spark, source, "zone_load").filter(F.col("load").isNotNull())
    period = F.when(_in_days(F.col("ts"), *TRAIN), F.lit("train")).when(
        F.col("ts") >= F.to_timestamp_ntz(F.lit(TEST_FROM)), F.lit("test")
    )
    rows = loads.withColumn("period", period).filter(F.col("period").isNotNull()).join(sized_broadcast(temps), "ts")
    yb = rows.filter(F.col("period") == "train").groupBy("zone_id").agg(
        F.min("load").alias("y_lo"), F.max("load").alias("y_hi")
    )
    rows = rows.join(sized_broadcast(yb), "zone_id")
    span = F.col("y_hi") - F.col("y_lo")
    y_scaled = F.when(span == 0, 0.0).otherwise(F.try_divide(F.col("load") - F.col("y_lo"), span))
    return rows.select(
        "zone_id", "ts", "period", "load", "y_lo", "y_hi", y_scaled.alias("y"), vanilla_design(rows).alias("x")
    )


def zone_load_forecast(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Forecast each zone's 2007 hourly load with the 292-term regression and report test errors."""
    design = zone_design(spark, source).cache()
    train = design.filter(F.col("period") == "train")
    coefs = fit_sparse(sparse_sums(train, ["zone_id"], "x", "y"), ["zone_id"], N_TERMS + 1).cache()
    target = target or output_dir(spark, "zone_models", source)
    write_table(coefs, target)
    test = design.filter(F.col("period") == "test")
    scored = score_sparse(test, ["zone_id"], "x", coefs, ["ts"])
    back = test.select("zone_id", "ts", "load", "y_lo", "y_hi").join(scored, ["zone_id", "ts"])
    back = back.withColumn("predicted", F.col("prediction") * (F.col("y_hi") - F.col("y_lo")) + F.col("y_lo"))
    errs = error_metrics(back, ["zone_id"], "load", "predicted").withColumnRenamed("n", "n_test")
    n_train = train.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.join(errs, "zone_id").select("zone_id", "n_train", "n_test", "mse", "rmse", "mae", "mape_pct")


def tune_zone_regularisation(
    spark: SparkSession, source: str, penalties=PENALTIES, folds: int = FOLDS, seed: int = 42
) -> DataFrame:
    """Cross-validated ridge penalty per zone over powers of ten, folds fixed by a seeded hash of ts.

    The penalty applies to the sum of squared errors with every feature and
    the load min-max scaled, and leaves the intercept free.
    """
    train = zone_design(spark, source, shifted=False).filter(F.col("period") == "train")
    train = train.withColumn("fold", F.pmod(F.xxhash64(F.lit(f"fold:{seed}"), F.col("ts")), F.lit(folds)).cast("int"))
    sums = sparse_sums(train, ["zone_id"], "x", "y", extra=["fold"])
    ranges = column_ranges(train.dropDuplicates(["ts"]), "x", N_TERMS + 1)
    cv = cross_validate_ridge(sums, ["zone_id"], "fold", N_TERMS + 1, penalties, ranges)
    best = Window.partitionBy("zone_id").orderBy(F.col("cv_mse").asc_nulls_last(), F.col("penalty").asc())
    return cv.withColumn("best", F.row_number().over(best) == 1)


ZONE_FORECAST_FEATURES_SQL = """WITH h AS (
  SELECT ts, avg(temp) AS t, CAST(row_number() OVER (ORDER BY ts) - 1 AS DOUBLE) AS trend, hour(ts) AS h, month(ts) - 1 AS m,
         isodow(ts) - 1 AS w
  FROM station_temps GROUP BY ts
)
SELECT ts, unnest(['trend', 't', 't_2', 't_3', 't_h_' || h, 't_2_h_' || h, 't_3_h_' || h, 't_m_' || m, 't_2_m_' || m,
                   't_3_m_' || m, 'm_' || m, 'h_d_int' || (24 * w + h), 'wd_' || w, 'h_' || h]) AS feature,
       unnest([trend, t, t * t, t * t * t, t, t * t, t * t * t, t, t * t, t * t * t, 1, 1, 1, 1]) AS value
FROM h"""


def zone_forecast_features(spark: SparkSession, source: str, include_h_wd: bool = True) -> DataFrame:
    """The regression's non-zero features of every hour by name, one row per hour and feature.

    Months and weekdays count from 0 (January, Monday). ``include_h_wd`` adds
    the plain hour and weekday indicators. Hours without a temperature keep
    their rows, with null temperature terms.
    """
    hours = row_number_by(station_mean_temperature(spark, source), [], sortable(F.col("ts"), is_timestamp=True), [], name="place")
    hour, month, weekday = F.hour("ts"), F.month("ts") - 1, F.weekday("ts")
    t = F.col("station_mean")
    one = F.lit(1.0)

    def feature(value: F.Column, name: str, part: F.Column | None = None) -> F.Column:
        full = F.lit(name) if part is None else F.concat(F.lit(name), part.cast("string"))
        return F.struct(full.alias("feature"), value.alias("value"))

    terms = [feature((F.col("place") - 1).cast("double"), "trend")]
    for name, power in (("t", t), ("t_2", t * t), ("t_3", t * t * t)):
        terms += [feature(power, name), feature(power, f"{name}_h_", hour), feature(power, f"{name}_m_", month)]
    terms += [feature(one, "m_", month), feature(one, "h_d_int", weekday * 24 + hour)]
    if include_h_wd:
        terms += [feature(one, "wd_", weekday), feature(one, "h_", hour)]
    return hours.select("ts", F.inline(F.array(*terms)))
