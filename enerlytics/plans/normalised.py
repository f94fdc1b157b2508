"""Consumption normalised to a site's long-term weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import join_dimension, sized_broadcast
from ..sources.tables import read_table
from .meters import curated_readings
from .weather import curated_weather

#: Outdoor temperature (°C) below which buildings are heated and above which they are cooled.
BALANCE_C = 18.0
#: The register's roll-over value, which is no reading.
ROLL_OVER = 99999.0
#: Yearly degree days below which a missing response to them does not matter.
NEGLIGIBLE = 10.0


def daily_use(spark: SparkSession, source: str) -> DataFrame:
    """Use and degree days of each meter and day that has both readings and site weather.

    A day belongs to the building that most of its readings name, so that a
    few readings with a wrong building do not change its weather.
    """
    read = curated_readings(spark, source).filter(F.col("kwh") != ROLL_OVER)
    days = read.groupBy("meter_id", F.to_date("ts").alias("day")).agg(
        F.mode("building_id", True).alias("building_id"), (F.avg("kwh") * 24).alias("use"), F.sum("kwh").alias("kwh")
    )
    weather = curated_weather(spark, source).groupBy("site_id", F.to_date("ts").alias("day")).agg(F.avg("air_temperature").alias("t"))
    sites = read_table(spark, source, "buildings").select("building_id", "site_id")
    rows = join_dimension(days, sites, "building_id").join(sized_broadcast(weather.filter(F.col("t").isNotNull())), ["site_id", "day"])
    return rows.withColumns({
        "hdd": F.greatest(F.lit(0.0), BALANCE_C - F.col("t")), "cdd": F.greatest(F.lit(0.0), F.col("t") - BALANCE_C),
    })


def weather_normalised_consumption(spark: SparkSession, source: str) -> DataFrame:
    """Annual consumption of each meter as it would be under its site's long-term degree days.

    Daily use is regressed on heating and cooling degree days per meter and
    year, from sums alone. A slope without any such degree days is null and
    counts as 0 where the site hardly has them in other years either. All
    coefficients are null where the days do not determine them.
    """
    years = daily_use(spark, source).groupBy("meter_id", F.year("day").alias("year")).agg(
        F.mode("site_id", True).alias("site_id"), F.count(F.lit(1)).alias("n_days"), F.sum("kwh").alias("metered_kwh"),
        F.avg("use").alias("use"), F.avg("hdd").alias("h"), F.avg("cdd").alias("c"),
        F.var_pop("hdd").alias("hh"), F.var_pop("cdd").alias("cc"), F.covar_pop("hdd", "cdd").alias("hc"),
        F.covar_pop("use", "hdd").alias("uh"), F.covar_pop("use", "cdd").alias("uc"),
        (F.max("hdd") > 0).alias("heated"), (F.max("cdd") > 0).alias("cooled"),
        (F.min("hdd") < F.max("hdd")).alias("h_varies"), (F.min("cdd") < F.max("cdd")).alias("c_varies"),
    )
    both = F.col("heated") & F.col("cooled")
    spread = F.col("hh") * F.col("cc") - F.col("hc") * F.col("hc")
    determined = F.when(both, spread > 1e-10 * F.col("hh") * F.col("cc")).otherwise(
        (~F.col("heated") | F.col("h_varies")) & (~F.col("cooled") | F.col("c_varies"))
    )
    per_hdd = F.when(both, F.try_divide(F.col("uh") * F.col("cc") - F.col("uc") * F.col("hc"), spread)).when(
        F.col("heated"), F.try_divide("uh", "hh"))
    per_cdd = F.when(both, F.try_divide(F.col("uc") * F.col("hh") - F.col("uh") * F.col("hc"), spread)).when(
        F.col("cooled"), F.try_divide("uc", "cc"))
    fitted = years.withColumns({"kwh_per_hdd": F.when(determined, per_hdd), "kwh_per_cdd": F.when(determined, per_cdd)})
    explained = F.coalesce(F.col("kwh_per_hdd") * F.col("h"), F.lit(0.0)) + F.coalesce(F.col("kwh_per_cdd") * F.col("c"), F.lit(0.0))
    fitted = fitted.withColumn("base_kwh", F.when(determined, F.col("use") - explained))

    normals = read_table(spark, source, "climate_normals").groupBy("site_id").agg(
        F.count_distinct("month").alias("months"), F.sum("hdd").alias("year_hdd"), F.sum("cdd").alias("year_cdd")
    ).filter(F.col("months") == 12)
    rows = join_dimension(fitted, normals, "site_id", "left")

    def share(slope: str, degree_days: str) -> F.Column:
        return F.coalesce(F.col(slope) * F.col(degree_days), F.when(F.col(degree_days) < NEGLIGIBLE, F.lit(0.0)))

    normalised = 365 * F.col("base_kwh") + share("kwh_per_hdd", "year_hdd") + share("kwh_per_cdd", "year_cdd")
    return rows.select(
        "meter_id", "year", "n_days", "metered_kwh", "base_kwh", "kwh_per_hdd", "kwh_per_cdd", normalised.alias("normalised_kwh")
    )
