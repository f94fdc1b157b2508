"""Dwelling thermal jobs: sensor curation, first-order RC fits, residuals and correlations.

The model is ``T[k+1] = a1*(T_ext - T) + a2*P + a3*S + a4*T`` per dwelling
measurement period, with no intercept. Periods are separate keys, so no
step crosses from one period to the next.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.thermal import rc_parameters
from ..operators.curate import collapse_mean
from ..operators.joins import sized_broadcast
from ..operators.lags import lagged_correlations
from ..operators.linear import cross_product_sums, fit_from_sums, predict
from ..operators.series import interpolate, next_value
from ..session import output_dir
from ..sources.tables import read_partitions, read_table, write_table

KEYS = ("dwelling_id", "period")
DT_H = 1.0 / 6.0
A4_BOUNDS = (1.0 - 1e-5, 1.0)
FEATURES = ("x_ext", "power_kw", "solar_kw_m2", "t_in")
COEFS = ("a1", "a2", "a3", "a4")
# Simulated steps, about, that one task holds: a day's steps are gathered in one row, which takes over 100 bytes a step.
TASK_STEPS = 200_000
CHANNELS = ("power_kw", "solar_kw_m2", "t_ext", "t_in", "t_thermostat", "t_bed1", "t_living")

INGEST_THERMAL_LOGS_SQL = """
SELECT dwelling_id, period, ts, avg(p_tot_w) / 1000 AS power_kw, avg(solar_w_m2) / 1000 AS solar_kw_m2,
       avg(t_external) AS t_ext, avg(t_average) AS t_in
FROM thermal_logs GROUP BY dwelling_id, period, ts"""


def _day_chunk(ts: str = "ts") -> F.Column:
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def curated_thermal(spark: SparkSession, source: str, extra: bool = False) -> DataFrame:
    """Sensor rows collapsed per ``(dwelling_id, period, ts)`` with power and irradiance in kW."""
    raw = read_table(spark, source, "thermal_logs").filter(
        F.col("dwelling_id").isNotNull() & F.col("period").isNotNull() & F.col("ts").isNotNull()
    )
    measures = ["p_tot_w", "solar_w_m2", "t_external", "t_average"] + (["t_thermostat", "t_bed1", "t_living"] if extra else [])
    means = collapse_mean(raw, [*KEYS, "ts"], measures)
    cols = [
        *KEYS, "ts", (F.col("p_tot_w") / 1000).alias("power_kw"), (F.col("solar_w_m2") / 1000).alias("solar_kw_m2"),
        F.col("t_external").alias("t_ext"), F.col("t_average").alias("t_in"),
    ]
    if extra:
        cols += ["t_thermostat", "t_bed1", "t_living"]
    return means.select(*cols)


def ingest_thermal_logs(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write curated sensor logs partitioned by dwelling and return them."""
    target = target or output_dir(spark, "curated_thermal", source)
    curated = curated_thermal(spark, source)
    write_table(curated, target, partition_by=["dwelling_id"])
    dwellings = read_table(spark, source, "thermal_logs").select("dwelling_id")
    return read_partitions(spark, target, curated, "dwelling_id", dwellings).select(*KEYS, "ts", "power_kw", "solar_kw_m2", "t_ext", "t_in")


def thermal_design(spark: SparkSession, source: str) -> DataFrame:
    """Rows the thermal fit uses: filled indoor temperature and power, next-step target."""
    cur = curated_thermal(spark, source)
    filled = interpolate(cur, list(KEYS), "ts", ["t_in", "power_kw"], chunk=_day_chunk())
    filled = filled.select(
        *KEYS, "ts", "t_ext", "solar_kw_m2", F.col("t_in_filled").alias("t_in"), F.col("power_kw_filled").alias("power_kw")
    )
    with_y = next_value(filled, list(KEYS), "ts", ["t_in"], chunk=_day_chunk(), prefix="y_")
    design = with_y.withColumnRenamed("y_t_in", "y").withColumn("x_ext", F.col("t_ext") - F.col("t_in"))
    needed = ["y", "t_ext", "t_in", "power_kw", "solar_kw_m2"]
    return design.na.drop(subset=needed)


def _periods(spark: SparkSession, source: str) -> DataFrame:
    """Every measurement period, whatever its rows hold."""
    return read_table(spark, source, "thermal_logs").select(*KEYS).na.drop().distinct()


def _fit(spark: SparkSession, source: str, bounded: bool) -> DataFrame:
    design = thermal_design(spark, source)
    sums = cross_product_sums(design, list(KEYS), list(FEATURES), "y")
    bounds = {3: A4_BOUNDS} if bounded else None
    coefs = fit_from_sums(sums, list(KEYS), list(FEATURES), bounded=bounds, coef_names=list(COEFS))
    # A period without a complete row has nothing to sum, but still an answer.
    coefs = _periods(spark, source).join(sized_broadcast(coefs), list(KEYS), "left").withColumns(
        {"n": F.coalesce("n", F.lit(0).cast("long")), "status": F.coalesce("status", F.lit("singular"))}
    )
    params = rc_parameters(F.col("a1"), F.col("a2"), F.col("a3"), DT_H)
    return coefs.withColumns(params)


def fit_thermal_bounded(spark: SparkSession, source: str) -> DataFrame:
    """First-order thermal coefficients per dwelling period with ``a4`` in ``[1 - 1e-5, 1]``."""
    fit = _fit(spark, source, bounded=True)
    return fit.select(*KEYS, "n", *COEFS, "tau_h", "c", "r", "g", "status")


def fit_thermal_free(spark: SparkSession, source: str) -> DataFrame:
    """The same fit with ``a4`` free; ``plausible`` flags positive a1, a2 and non-negative a3."""
    fit = _fit(spark, source, bounded=False)
    plausible = (F.col("a1") > 0) & (F.col("a2") > 0) & (F.col("a3") >= 0)
    return fit.select(*KEYS, "n", *COEFS, "tau_h", "c", "r", "g", F.coalesce(plausible, F.lit(False)).alias("plausible"))


def thermal_residuals(spark: SparkSession, source: str) -> DataFrame:
    """One-step fitted indoor temperature, residual and per-period RMSE of the bounded fit."""
    design = thermal_design(spark, source)
    coefs = fit_thermal_bounded(spark, source).select(*KEYS, *COEFS)
    scored = design.join(coefs, list(KEYS)).withColumn(
        "fitted", predict(coefs, list(FEATURES), list(COEFS))
    ).withColumn("residual", F.col("y") - F.col("fitted"))
    rmse = scored.groupBy(*KEYS).agg(F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("rmse"))
    return scored.join(rmse, list(KEYS)).select(*KEYS, "ts", "y", "fitted", "residual", "rmse")


def thermal_fit_transfer(spark: SparkSession, source: str) -> DataFrame:
    """The error of each period's fitted model on every measurement period of its dwelling, the own one included.

    Whether thermal parameters hold at another time shows in how much the error rises. Each period is reduced once to the
    cross-products of its steps; a model's error follows from these, so no row is scored once per model. Steps are taken as
    changes of the indoor temperature, which are small, so that the sums stay exact.
    """
    terms = ("change", *FEATURES)
    steps = thermal_design(spark, source).withColumn("change", F.col("y") - F.col("t_in"))
    pairs = [(a, b) for i, a in enumerate(terms) for b in terms[i:]]
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs] + [F.sum(a).alias(f"sum_{a}") for a in terms]
    moments = steps.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"), *sums, (F.count(F.lit(1)) * F.var_pop("y")).alias("tss"), (F.min("y") == F.max("y")).alias("flat")
    )
    tests = _periods(spark, source).join(moments, list(KEYS), "left").withColumnRenamed("period", "test_period")
    fits = fit_thermal_bounded(spark, source).select("dwelling_id", F.col("period").alias("fit_period"), *COEFS)
    weights = {"change": F.lit(1.0)} | {f: -F.col(a) for f, a in zip(FEATURES, COEFS)}
    weights["t_in"] = 1 - F.col("a4")  # the change already holds one t_in
    rss = sum(((1 if a == b else 2) * weights[a] * weights[b] * F.col(f"`{a}*{b}`") for a, b in pairs), F.lit(0.0))
    error = sum((weights[a] * F.col(f"sum_{a}") for a in terms), F.lit(0.0))
    scored = fits.join(sized_broadcast(tests), "dwelling_id").withColumns({"rss": F.greatest(rss, F.lit(0.0)), "error": error})
    scored = scored.withColumn("rss", F.when(F.col("a1").isNotNull(), F.col("rss")))
    return scored.select(
        "dwelling_id", "fit_period", "test_period", F.coalesce("rows", F.lit(0)).cast("long").alias("n"),
        F.sqrt(F.col("rss") / F.col("rows")).alias("rmse"), (F.col("error") / F.col("rows")).alias("bias"),
        F.when(~F.col("flat"), 1 - F.try_divide("rss", "tss")).alias("r2"), F.sqrt(F.col("`change*change`") / F.col("rows")).alias("persistence_rmse"),
    )


def sensor_lag_correlations(spark: SparkSession, source: str, max_lag: int = 144) -> DataFrame:
    """How strongly each sensor channel follows itself and every other one, 1 to ``max_lag`` rows later.

    The delay at which a correlation peaks tells how fast heat moves: from heater to room, or from outdoors to indoors. Only
    pairs of rows that hold both values count; gaps are not filled.
    """
    found = lagged_correlations(curated_thermal(spark, source, extra=True), list(KEYS), "ts", list(CHANNELS), max_lag, chunk=_day_chunk())
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag")
    channel = lambda name: F.explode(F.array(*map(F.lit, CHANNELS))).alias(name)
    grid = _periods(spark, source).select("*", channel("leader")).select("*", channel("follower")).select("*", lags)
    return grid.join(found, [*KEYS, "leader", "follower", "lag"], "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def rc_model_simulation(spark: SparkSession, source: str) -> DataFrame:
    """Indoor temperature under each planned heating schedule, one step ahead and rolled out over the period.

    Steps are the logged times for which there is a plan; the plan's power
    replaces the metered one. Each step maps a temperature ``T`` to
    ``keep * T + gain``. Steps of a day compose to one such map, so the days
    of a period are chained first and then rolled out side by side. Steps
    are dealt to tasks in parts whose number follows the number of steps, as
    they are small when shuffled, but not when sorted and gathered by day.
    """
    filled = interpolate(curated_thermal(spark, source), list(KEYS), "ts", ["t_in", "t_ext", "solar_kw_m2"], chunk=_day_chunk())
    logged = filled.select(*KEYS, "ts", *[F.col(f"{c}_filled").alias(c) for c in ("t_in", "t_ext", "solar_kw_m2")]).na.drop()
    plans = read_table(spark, source, "heating_plans")
    parts = max(spark.sparkContext.defaultParallelism, -(-plans.count() // TASK_STEPS))
    at = ["dwelling_id", "ts"]
    steps = logged.repartition(parts, *at).join(plans.repartition(parts, *at), at)
    steps = steps.join(sized_broadcast(fit_thermal_bounded(spark, source).select(*KEYS, *COEFS)), list(KEYS), "left")
    gain = F.col("a1") * F.col("t_ext") + F.col("a2") * F.col("power_kw") + F.col("a3") * F.col("solar_kw_m2")
    steps = steps.withColumns({"keep": F.col("a4") - F.col("a1"), "gain": gain, "day": _day_chunk()})

    series = [*KEYS, "scenario"]
    days = steps.repartition(parts, *series).groupBy(*series, "day").agg(
        F.first("keep").alias("keep"), F.array_sort(F.collect_list(F.struct("ts", "power_kw", "t_in", "gain"))).alias("steps")
    )
    through_day = F.struct(
        F.pow("keep", F.size("steps")).alias("keep"),
        F.aggregate("steps", F.lit(0.0), lambda t, s: t * F.col("keep") + s["gain"]).alias("gain"),
    )
    by_day = Window.partitionBy(*series).orderBy("day")
    days = days.withColumn("map", through_day).withColumns({
        "before": F.collect_list("map").over(by_day.rowsBetween(Window.unboundedPreceding, -1)),
        "first": F.first(F.col("steps")[0]["t_in"]).over(by_day),
    })
    start = F.aggregate("before", F.col("first"), lambda t, d: t * d["keep"] + d["gain"])
    path = F.aggregate(
        "steps", F.array(F.col("start")), lambda t, s: F.concat(t, F.array(F.element_at(t, -1) * F.col("keep") + s["gain"]))
    )
    rolled = days.withColumn("start", start).withColumn("path", path)
    rows = rolled.select(*series, "keep", "path", F.posexplode("steps").alias("place", "step"))
    return rows.select(
        *series, "step.ts", "step.power_kw", "step.t_in", (F.col("step.t_in") * F.col("keep") + F.col("step.gain")).alias("t_one_step"),
        F.col("path")[F.col("place") + 1].alias("t_multi_step"),
    )


SENSOR_CORRELATIONS_SQL = """WITH c AS (
  SELECT dwelling_id, period, ts, avg(p_tot_w) / 1000 AS power_kw, avg(solar_w_m2) / 1000 AS solar_kw_m2,
         avg(t_external) AS t_ext, avg(t_average) AS t_in, avg(t_thermostat) AS t_thermostat, avg(t_bed1) AS t_bed1,
         avg(t_living) AS t_living
  FROM thermal_logs GROUP BY dwelling_id, period, ts
), l AS (
  SELECT *, """ + ", ".join(
    f"lead({ch}) OVER (PARTITION BY dwelling_id, period ORDER BY ts) AS next_{ch}" for ch in CHANNELS
) + """ FROM c
)
""" + " UNION ALL ".join(
    [
        f"SELECT dwelling_id, period, '{a}' AS channel_a, '{b}' AS channel_b, 0 AS lag, "
        f"CASE WHEN count({a} + {b}) >= 2 AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
        f"AND var_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, {b}) END AS corr FROM l GROUP BY ALL"
        for a, b in combinations(sorted(CHANNELS), 2)
    ]
    + [
        f"SELECT dwelling_id, period, '{a}', '{a}', 1, "
        f"CASE WHEN count({a} + next_{a}) >= 2 AND var_pop({a}) FILTER (WHERE next_{a} IS NOT NULL) > 0 "
        f"AND var_pop(next_{a}) FILTER (WHERE {a} IS NOT NULL) > 0 THEN corr({a}, next_{a}) END FROM l GROUP BY ALL"
        for a in CHANNELS
    ]
)


def _safe_corr(a: F.Column, b: F.Column) -> F.Column:
    both = a.isNotNull() & b.isNotNull()
    x, y = F.when(both, a), F.when(both, b)
    ok = (F.count(x) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return F.when(ok, F.corr(x, y))


def sensor_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Pairwise channel correlations and lag-1 autocorrelations per dwelling period.

    All 28 correlations come from one aggregate pass per period; the wide
    row is then unpivoted.
    """
    cur = curated_thermal(spark, source, extra=True)
    with_next = next_value(cur, list(KEYS), "ts", list(CHANNELS), chunk=_day_chunk())
    specs = [(a, b, 0, F.col(a), F.col(b)) for a, b in combinations(sorted(CHANNELS), 2)]
    specs += [(a, a, 1, F.col(a), F.col(f"next_{a}")) for a in CHANNELS]
    wide = with_next.groupBy(*KEYS).agg(*[_safe_corr(x, y).alias(f"{a}|{b}|{lag}") for a, b, lag, x, y in specs])
    long = wide.unpivot(list(KEYS), [f"`{a}|{b}|{lag}`" for a, b, lag, _, _ in specs], "pair", "corr")
    parts = F.split("pair", r"\|")
    return long.select(
        *KEYS, parts[0].alias("channel_a"), parts[1].alias("channel_b"), parts[2].cast("int").alias("lag"), "corr"
    )
