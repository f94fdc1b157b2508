"""Building-stock trend indicators: year-on-year change and change against a base year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

MEASURES = ("advanced", "emerging", "energy_intensity", "residential", "non_residential")
BASE_YEAR = 2010

STOCK_TREND_CHANGES_SQL = """WITH l AS (
  UNPIVOT stock_trends ON advanced, emerging, energy_intensity, residential, non_residential
  INTO NAME measure VALUE value
), d AS (SELECT DISTINCT area, year FROM stock_trends),
full_rows AS (
  SELECT d.area, d.year, m.measure, l.value
  FROM d CROSS JOIN (SELECT unnest(['advanced', 'emerging', 'energy_intensity', 'residential', 'non_residential'])
                     AS measure) m
  LEFT JOIN l ON l.area = d.area AND l.year = d.year AND l.measure = m.measure
)
SELECT f.area, f.year, f.measure, f.value,
       f.value - lag(f.value) OVER (PARTITION BY f.area, f.measure ORDER BY f.year) AS diff,
       CASE WHEN f.value IS NULL OR b.value IS NULL OR f.value = 0 THEN NULL
            ELSE 100.0 * (f.value - b.value) / f.value END AS change_pct
FROM full_rows f LEFT JOIN full_rows b ON b.area = f.area AND b.measure = f.measure AND b.year = 2010"""


def stock_trend_changes(
    spark: SparkSession, source: str, base_year: int = BASE_YEAR, relative_to: str = "current"
) -> DataFrame:
    """Year-on-year difference and change against ``base_year`` per area and measure.

    ``change_pct`` divides by the current value by default
    (``relative_to='base'`` divides by the base value instead).
    """
    trends = read_table(spark, source, "stock_trends")
    long = trends.unpivot(["area", "year"], list(MEASURES), "measure", "value")
    w = Window.partitionBy("area", "measure").orderBy("year")
    base = long.filter(F.col("year") == base_year).select("area", "measure", F.col("value").alias("base"))
    joined = long.join(base, ["area", "measure"], "left")
    denom = F.col("value") if relative_to == "current" else F.col("base")
    change = F.when(
        F.col("value").isNull() | F.col("base").isNull() | (denom == 0), F.lit(None).cast("double")
    ).otherwise(F.lit(100.0) * (F.col("value") - F.col("base")) / denom)
    return joined.select(
        "area", "year", "measure", "value", (F.col("value") - F.lag("value").over(w)).alias("diff"),
        change.alias("change_pct"),
    )
