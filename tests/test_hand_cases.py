"""Edge cases computed by hand from the definitions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from enerlytics.functions.text import WALL_RULES, classify_text
from enerlytics.functions.thermal import rc_parameters
from enerlytics.operators.curate import latest_numbered, latest_readings
from enerlytics.operators.series import interpolate, month_chunk, next_value
from enerlytics.operators.stats import describe_numeric, exact_quantiles, histogram
from enerlytics.plans import schedules, stock


def test_interpolation_in_row_position(spark):
    rows = [(None, 0), (1.0, 1), (None, 2), (4.0, 10), (None, 11)]
    df = spark.createDataFrame([("m", f"2016-01-01 {h:02d}:00:00", v) for v, h in rows], "k string, t string, v double")
    df = df.withColumn("ts", F.to_timestamp_ntz("t"))
    out = interpolate(df, ["k"], "ts", ["v"], chunk=(F.hour("ts") >= 2).cast("int")).orderBy("ts").collect()
    assert [r.v_filled for r in out] == [None, 1.0, 2.5, 4.0, 4.0]


def test_interpolation_across_chunks_matches_single_window(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(3)
    n = 500
    values = rng.normal(size=n)
    values[rng.random(n) < 0.4] = np.nan
    values[:7] = np.nan
    values[-9:] = np.nan
    pdf = pd.DataFrame({"k": ["a"] * n, "i": np.arange(n), "v": values})
    df = spark.createDataFrame(pdf).withColumn("v", F.when(~F.isnan("v"), F.col("v")))
    out = interpolate(df, ["k"], "i", ["v"], chunk=(F.col("i") / 37).cast("int")).orderBy("i").toPandas()
    expected = pd.Series(values).interpolate(limit_direction="forward")
    assert np.allclose(out.v_filled.to_numpy(dtype=float), expected.to_numpy(), equal_nan=True)


def test_next_value_crosses_chunks(spark):
    df = spark.createDataFrame([("a", i, float(i)) for i in range(10)], "k string, i int, v double")
    out = next_value(df, ["k"], "i", ["v"], chunk=(F.col("i") / 3).cast("int")).orderBy("i").collect()
    assert [r.next_v for r in out] == [float(i) for i in range(1, 10)] + [None]


def test_quartiles_and_sample_std(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    row = describe_numeric(df, ["x"]).first()
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 3.25)
    assert math.isclose(row.std, 1.290994, rel_tol=1e-6)


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    values = np.concatenate([rng.exponential(size=3000), np.full(500, 2.0)])
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(values)], "g int, v double")
    out = {r.g: r for r in exact_quantiles(df, ["g"], "v", [0.01, 0.5, 0.99], ["a", "b", "c"], buckets=16).collect()}
    for g in range(3):
        vals = values[np.arange(len(values)) % 3 == g]
        assert np.allclose([out[g].a, out[g].b, out[g].c], np.quantile(vals, [0.01, 0.5, 0.99]))
        assert out[g].n == len(vals)


def test_histogram_counts_and_densities(spark):
    df = spark.createDataFrame([(float(x),) for x in range(5)], "x double")
    rows = histogram(df, [], "x", 2).orderBy("bin").collect()
    assert [r.n for r in rows] == [2, 3]
    assert [round(r.density, 9) for r in rows] == [0.2, 0.3]


def test_rc_parameters(spark):
    df = spark.createDataFrame([(0.0208, 0.16, 0.0)], "a1 double, a2 double, a3 double")
    row = df.select(*[c.alias(n) for n, c in rc_parameters(F.col("a1"), F.col("a2"), F.col("a3"), 1 / 6).items()]).first()
    assert math.isclose(row.tau_h, 8.012821, rel_tol=1e-6)
    assert math.isclose(row.c, 1.041667, rel_tol=1e-6)
    assert math.isclose(row.r, 7.692308, rel_tol=1e-6)


def test_wall_classes_first_rule_wins(spark):
    texts = ["Cavity wall, filled cavity", "Solid brick, as built, no insulation (assumed)", "cavity wall, filled cavity", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.c for r in df.select(classify_text("t", WALL_RULES).alias("c")).collect()]
    assert got == ["Insulated Cavity Wall", "Uninsulated Solid Wall", None, None]


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_schedule_cost_and_comfort(spark, tmp_path):
    # Made-up schedule: 1 kW for one whole day of 10-minute steps.
    folder = str(tmp_path)
    steps = [("d1", "s", f"2024-01-15 {i // 6:02d}:{(i % 6) * 10:02d}:00", 1.0, 21.0) for i in range(144)]
    _write(spark, folder, "heating_schedules", steps, "dwelling_id string, scenario string, t string, power_kw double, t_end double")
    sched = spark.read.parquet(f"{folder}/heating_schedules.parquet").withColumn("ts", F.to_timestamp_ntz("t")).drop("t")
    sched.select("dwelling_id", "scenario", "ts", "power_kw", "t_end").write.mode("overwrite").parquet(f"{folder}/hs")
    spark.read.parquet(f"{folder}/hs").write.mode("overwrite").parquet(f"{folder}/heating_schedules.parquet")
    tariffs = [("tou", h, 0.5 if 17 <= h < 20 else 0.2 if 7 <= h < 17 else 0.08) for h in range(24)]
    tariffs += [("flat", h, 0.2) for h in range(24)]
    _write(spark, folder, "tariffs", tariffs, "tariff string, hour int, price double")
    cost = {r.tariff: r.cost for r in schedules.schedule_energy_cost(spark, folder).collect()}
    assert math.isclose(cost["tou"], 4.38) and math.isclose(cost["flat"], 4.80)


def test_comfort_penalty(spark, tmp_path):
    folder = str(tmp_path)
    rows = [("d", "s", f"2024-01-15 00:{m:02d}:00", 1.0, t) for m, t in zip([0, 10, 20], [19.0, 21.0, 24.0])]
    df = spark.createDataFrame(rows, "dwelling_id string, scenario string, t string, power_kw double, t_end double")
    df.withColumn("ts", F.to_timestamp_ntz("t")).select("dwelling_id", "scenario", "ts", "power_kw", "t_end").write.parquet(
        f"{folder}/heating_schedules.parquet"
    )
    row = schedules.comfort_audit(spark, folder).first()
    assert row.n_temp_violations == 2 and math.isclose(row.penalty, 12.5) and not row.feasible


def test_stock_changes_against_base(spark, tmp_path):
    folder = str(tmp_path)
    rows = [("a", 2009, 145.1), ("a", 2010, 168.5), ("a", 2011, 163.2)]
    df = spark.createDataFrame(rows, "area string, year int, advanced double")
    for c in ("emerging", "energy_intensity", "residential", "non_residential"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    df.write.parquet(f"{folder}/stock_trends.parquet")
    out = {r.year: r for r in stock.stock_trend_changes(spark, folder, base_year=2009).filter("measure = 'advanced'").collect()}
    assert math.isclose(out[2011].diff, -5.3, abs_tol=1e-9)
    assert math.isclose(out[2010].change_pct, 13.887240, rel_tol=1e-6)
    assert out[2009].diff is None


def test_month_chunk_is_ordered(spark):
    df = spark.sql("SELECT timestamp_ntz'2016-12-31 23:00:00' AS a, timestamp_ntz'2017-01-01 00:00:00' AS b")
    row = df.select(month_chunk("a").alias("a"), month_chunk("b").alias("b")).first()
    assert row.a < row.b


@pytest.mark.parametrize("n", [1, 2])
def test_histogram_constant_range(spark, n):
    df = spark.createDataFrame([(3.0,)] * n, "x double")
    rows = histogram(df, [], "x", 2).orderBy("bin").collect()
    assert (rows[0].lower, rows[-1].upper) == (2.5, 3.5)
    assert sum(r.n for r in rows) == n


def test_numbered_curation_picks_the_same_versions(spark):
    # Made-up readings: equal copies, corrections, a null and a NaN, and ties that only the building or meter type decides.
    raw = spark.createDataFrame(
        [("m1", "b1", "gas", 0, 1.0, 1)] * 500
        + [("m1", "b1", "gas", 0, None, 1), ("m1", "b1", "gas", 0, 0.5, 2), ("m1", "b2", "gas", 0, 0.5, 2), ("m1", "b2", None, 0, 0.5, 2)]
        + [("m2", "b1", "gas", 1, None, 3), ("m2", "b1", "gas", 1, -1.0, 3), ("m2", "b1", "gas", 2, float("nan"), 3), ("m2", "b1", "gas", 2, 9.0, 3)]
        + [(None, "b1", "gas", 1, 1.0, 3), ("m3", None, "gas", 1, 1.0, 3), ("m3", "b1", None, None, 1.0, 3), ("m3", "b1", None, 1, None, 3)],
        "meter_id string, building_id string, meter string, t int, kwh double, r int",
    ).selectExpr("meter_id", "building_id", "meter", "timestamp_ntz '2016-01-31 23:00:00' + make_dt_interval(0, t) ts", "kwh",
                 "timestamp_ntz '2016-02-01' + make_dt_interval(r) received_at")
    want = latest_readings(raw)
    got = latest_numbered(raw, month_chunk("ts"))
    assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
    assert got.where("meter_id = 'm1'").select("building_id", "meter", "kwh", "n_versions").collect() == [("b2", "gas", 0.5, 504)]
