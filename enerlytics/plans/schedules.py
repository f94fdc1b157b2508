"""Heating-schedule costing, comfort audit and ranking.

Schedules are supplied (for example by an optimiser run elsewhere); these
jobs price them under each tariff, check them against the comfort band and
power limits, and rank them per dwelling, day and tariff.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import join_dimension
from ..sources.tables import read_table

STEP_H = 1.0 / 6.0
BAND = (20.0, 23.5)
POWER_LIMITS = (0.0, 8.0)
PENALTY_WEIGHT = 10.0
DAY_KEYS = ("dwelling_id", "scenario", "day")

SCHEDULE_ENERGY_COST_SQL = """
SELECT s.dwelling_id, s.scenario, CAST(s.ts AS DATE) AS day, t.tariff,
       sum(s.power_kw * (1.0 / 6.0)) AS energy_kwh, sum(t.price * s.power_kw * (1.0 / 6.0)) AS cost
FROM heating_schedules s JOIN tariffs t ON t.hour = hour(s.ts)
GROUP BY ALL"""

COMFORT_AUDIT_SQL = """
SELECT dwelling_id, scenario, CAST(ts AS DATE) AS day, count(*) AS n_steps,
       count(*) FILTER (WHERE t_end > 23.5 OR t_end < 20.0) AS n_temp_violations,
       count(*) FILTER (WHERE power_kw < 0.0 OR power_kw > 8.0) AS n_power_violations,
       10.0 * sum(greatest(0.0, t_end - 23.5) ^ 2 + greatest(0.0, 20.0 - t_end) ^ 2) AS penalty,
       count(*) FILTER (WHERE t_end > 23.5 OR t_end < 20.0) = 0
         AND count(*) FILTER (WHERE power_kw < 0.0 OR power_kw > 8.0) = 0 AS feasible
FROM heating_schedules GROUP BY ALL"""

RANK_SCHEDULES_SQL = f"""WITH c AS ({SCHEDULE_ENERGY_COST_SQL}), a AS ({COMFORT_AUDIT_SQL}),
j AS (SELECT c.dwelling_id, c.day, c.tariff, c.scenario, c.cost, a.penalty, a.feasible
      FROM c JOIN a USING (dwelling_id, scenario, day))
SELECT dwelling_id, day, tariff, scenario, cost, penalty,
       CASE WHEN feasible THEN CAST(row_number() OVER (PARTITION BY dwelling_id, day, tariff, feasible
                                                       ORDER BY cost, scenario) AS INTEGER) END AS hard_rank,
       CAST(row_number() OVER (PARTITION BY dwelling_id, day, tariff ORDER BY cost + penalty, scenario) AS INTEGER)
         AS soft_rank
FROM j"""


PRICE_OF_COMFORT_SQL = """
WITH a AS (SELECT dwelling_id, scenario, CAST(ts AS DATE) AS day, count(DISTINCT hour(ts)) AS hours,
                  sum(greatest(0.0, t_end - 23.5) ^ 2 + greatest(0.0, 20.0 - t_end) ^ 2) AS v
           FROM heating_schedules GROUP BY ALL HAVING count(*) FILTER (WHERE power_kw < 0.0 OR power_kw > 8.0) = 0),
c AS (SELECT s.dwelling_id, s.scenario, CAST(s.ts AS DATE) AS day, t.tariff, count(DISTINCT t.hour) AS hours,
             sum(t.price * s.power_kw * (1.0 / 6.0)) AS cost
      FROM heating_schedules s JOIN tariffs t ON t.hour = hour(s.ts) WHERE t.price IS NOT NULL GROUP BY ALL),
j AS (SELECT dwelling_id, day, tariff, scenario, cost, v, min(cost) OVER g AS lowest,
             min(cost) FILTER (WHERE v = 0) OVER g AS comfortable
      FROM a JOIN c USING (dwelling_id, scenario, day, hours) WHERE cost IS NOT NULL
      WINDOW g AS (PARTITION BY dwelling_id, day, tariff))
SELECT dwelling_id, day, tariff, min(scenario) FILTER (WHERE cost - lowest < 1e-9) AS cheapest_scenario,
       min(cost) AS lowest_cost, min(scenario) FILTER (WHERE v = 0 AND cost - comfortable < 1e-9) AS comfortable_scenario,
       any_value(comfortable) AS comfortable_cost, any_value(comfortable) - min(cost) AS extra_cost,
       CASE WHEN any_value(comfortable) IS NOT NULL THEN
         coalesce(max((comfortable - cost) / v) FILTER (WHERE v > 0 AND comfortable - cost >= 1e-9), 0.0) END AS min_weight
FROM j GROUP BY dwelling_id, day, tariff"""


def schedule_energy_cost(spark: SparkSession, source: str, dt_h: float = STEP_H) -> DataFrame:
    """Energy and cost of each schedule day under each tariff.

    Steps are first summed per hour, so the tariff join sees one row per
    schedule hour instead of one per step.
    """
    sched = read_table(spark, source, "heating_schedules")
    hourly = sched.groupBy(
        "dwelling_id", "scenario", F.col("ts").cast("date").alias("day"), F.hour("ts").cast("int").alias("hour")
    ).agg(F.sum("power_kw").alias("kw_steps"))
    tariffs = read_table(spark, source, "tariffs")
    priced = join_dimension(hourly, tariffs, "hour")
    dt = F.lit(float(dt_h))
    return priced.groupBy(*DAY_KEYS, "tariff").agg(
        F.sum(F.col("kw_steps") * dt).alias("energy_kwh"), F.sum(F.col("price") * F.col("kw_steps") * dt).alias("cost")
    )


def comfort_audit(
    spark: SparkSession, source: str, band: tuple[float, float] = BAND,
    power_limits: tuple[float, float] = POWER_LIMITS, weight: float = PENALTY_WEIGHT,
) -> DataFrame:
    """Comfort-band and power-limit violations and the comfort penalty of each schedule day."""
    sched = read_table(spark, source, "heating_schedules")
    over = F.greatest(F.lit(0.0), F.col("t_end") - F.lit(band[1]))
    under = F.greatest(F.lit(0.0), F.lit(band[0]) - F.col("t_end"))
    temp_bad = (over > 0) | (under > 0)
    power_bad = (F.col("power_kw") < F.lit(power_limits[0])) | (F.col("power_kw") > F.lit(power_limits[1]))
    audit = sched.groupBy("dwelling_id", "scenario", F.col("ts").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_steps"), F.count_if(temp_bad).alias("n_temp_violations"),
        F.count_if(power_bad).alias("n_power_violations"),
        (F.lit(float(weight)) * F.sum(over * over + under * under)).alias("penalty"),
    )
    return audit.withColumn("feasible", (F.col("n_temp_violations") == 0) & (F.col("n_power_violations") == 0))


def rank_schedules(spark: SparkSession, source: str) -> DataFrame:
    """Rank schedules per dwelling, day and tariff: by cost among feasible ones, and by cost plus penalty."""
    cost = schedule_energy_cost(spark, source)
    audit = comfort_audit(spark, source).select(*DAY_KEYS, "penalty", "feasible")
    joined = cost.join(audit, list(DAY_KEYS))
    group = ["dwelling_id", "day", "tariff"]
    hard = Window.partitionBy(*group, "feasible").orderBy("cost", "scenario")
    soft = Window.partitionBy(*group).orderBy(F.col("cost") + F.col("penalty"), "scenario")
    return joined.select(
        "dwelling_id", "day", "tariff", "scenario", "cost", "penalty",
        F.when(F.col("feasible"), F.row_number().over(hard)).cast("int").alias("hard_rank"),
        F.row_number().over(soft).cast("int").alias("soft_rank"),
    )


def price_of_comfort(
    spark: SparkSession, source: str, band: tuple[float, float] = BAND,
    power_limits: tuple[float, float] = POWER_LIMITS, dt_h: float = STEP_H, tie: float = 1e-9,
) -> DataFrame:
    """What staying in the comfort band costs each dwelling, day and tariff, and from which weight on it pays.

    Schedules beyond the power limits take no part, nor do those with an hour that the tariff does not price. ``min_weight``
    is the smallest price of a squared degree outside the band at which no schedule beats the cheapest comfortable one.
    Costs less than ``tie`` apart count as equal; the first scenario name then stands for them. Where no schedule is
    comfortable the comfort columns are null.
    """
    sched = read_table(spark, source, "heating_schedules")
    over = F.greatest(F.lit(0.0), F.col("t_end") - F.lit(band[1]))
    under = F.greatest(F.lit(0.0), F.lit(band[0]) - F.col("t_end"))
    power_bad = (F.col("power_kw") < F.lit(power_limits[0])) | (F.col("power_kw") > F.lit(power_limits[1]))
    hourly = sched.groupBy(*[F.col(k) for k in DAY_KEYS[:2]], F.col("ts").cast("date").alias("day"), F.hour("ts").cast("int").alias("hour")).agg(
        F.sum("power_kw").alias("kw_steps"), F.sum(over * over + under * under).alias("v"), F.count_if(power_bad).alias("n_bad"),
    )
    # One row per schedule with its hours inside: each tariff is then looked up without shuffling the schedules again.
    days = hourly.groupBy(*DAY_KEYS).agg(
        F.collect_list(F.struct("hour", "kw_steps")).alias("hours"), F.sum("v").alias("v"), F.sum("n_bad").alias("n_bad"),
    ).filter("n_bad = 0 AND dwelling_id IS NOT NULL AND scenario IS NOT NULL AND day IS NOT NULL")
    tariffs = read_table(spark, source, "tariffs").filter(F.col("price").isNotNull())
    steps = days.select(*DAY_KEYS, "v", F.size("hours").alias("n_hours"), F.inline("hours"))
    costs = join_dimension(steps, tariffs, "hour").groupBy(*DAY_KEYS, "tariff").agg(
        F.first("v").alias("v"), F.first("n_hours").alias("n_hours"), F.count_distinct("hour").alias("n_priced"),
        F.sum(F.col("price") * F.col("kw_steps") * F.lit(float(dt_h))).alias("cost"),
    ).filter("n_hours = n_priced AND cost IS NOT NULL")
    group = ["dwelling_id", "day", "tariff"]
    whole = Window.partitionBy(*group)
    cost, comfy, v = F.col("cost"), F.col("comfortable_cost"), F.col("v")
    compared = costs.withColumns({
        "lowest_cost": F.min("cost").over(whole), "comfortable_cost": F.min(F.when(v == 0, cost)).over(whole),
    })
    weight = F.max(F.when((v > 0) & (comfy - cost >= tie), (comfy - cost) / v))
    return compared.groupBy(*group, "lowest_cost", "comfortable_cost").agg(
        F.min(F.when(cost - F.col("lowest_cost") < tie, F.col("scenario"))).alias("cheapest_scenario"),
        F.min(F.when((v == 0) & (cost - comfy < tie), F.col("scenario"))).alias("comfortable_scenario"), weight.alias("weight"),
    ).select(
        *group, "cheapest_scenario", "lowest_cost", "comfortable_scenario", "comfortable_cost",
        (comfy - F.col("lowest_cost")).alias("extra_cost"),
        F.when(comfy.isNotNull(), F.coalesce("weight", F.lit(0.0))).alias("min_weight"),
    )
