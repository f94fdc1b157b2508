"""Thermal jobs per measurement period: periods without data, models tried on other periods, and lagged correlations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerlytics.operators.lags import lagged_correlations
from enerlytics.plans import thermal
from enerlytics.sources.tables import read_table, table_path
from tests.conftest import SMALL


@pytest.fixture(scope="module")
def logs(spark, tmp_path_factory):
    """Two periods of one dwelling, a third without indoor temperature and a fourth of a single row."""
    folder = str(tmp_path_factory.mktemp("logs"))
    raw = read_table(spark, SMALL, "thermal_logs")
    home = raw.where(F.col("dwelling_id") == raw.select(F.min("dwelling_id")).first()[0])
    blank = home.where("period = 'P1'").withColumns({"period": F.lit("P3"), "t_average": F.lit(None).cast("double")})
    one = home.where("period = 'P1'").limit(1).withColumn("period", F.lit("P4"))
    home.unionByName(blank).unionByName(one).write.parquet(table_path(folder, "thermal_logs"))
    return folder


def test_every_period_has_a_fit(spark, logs):
    for fit in (thermal.fit_thermal_bounded, thermal.fit_thermal_free):
        rows = {r.period: r for r in fit(spark, logs).collect()}
        assert set(rows) == {"P1", "P2", "P3", "P4"} and rows["P1"].a1 is not None
        assert all(rows[p].n == 0 and rows[p].a1 is None for p in ("P3", "P4"))
    assert {r.period: r.status for r in thermal.fit_thermal_bounded(spark, logs).collect()}["P3"] == "singular"


def test_residuals_follow_the_fitted_model(spark, logs):
    fits = {r.period: r for r in thermal.fit_thermal_bounded(spark, logs).collect()}
    design = thermal.thermal_design(spark, logs).toPandas().set_index(["period", "ts"])
    got = thermal.thermal_residuals(spark, logs).toPandas()
    assert len(got) == len(design) and set(got.period) == {"P1", "P2"}
    for period, rows in got.groupby("period"):
        own, a = design.loc[period].loc[rows.ts], fits[period]
        fitted = a.a1 * (own.t_ext - own.t_in) + a.a2 * own.power_kw + a.a3 * own.solar_kw_m2 + a.a4 * own.t_in
        assert np.allclose(rows.fitted, fitted) and np.allclose(rows.residual, own.y - fitted)
        assert np.allclose(rows.rmse, np.sqrt(np.mean((own.y - fitted) ** 2)))


def test_models_on_other_periods(spark, logs):
    fits = {r.period: r for r in thermal.fit_thermal_bounded(spark, logs).collect()}
    design = dict(list(thermal.thermal_design(spark, logs).toPandas().groupby("period")))
    got = {(r.fit_period, r.test_period): r for r in thermal.thermal_fit_transfer(spark, logs).collect()}
    assert len(got) == 16
    for (fit, test), row in got.items():
        if test not in design:
            assert row.n == 0 and row.rmse is row.bias is row.r2 is row.persistence_rmse is None
            continue
        a, d = fits[fit], design[test]
        assert row.n == len(d) and row.persistence_rmse == pytest.approx(np.sqrt(np.mean((d.y - d.t_in) ** 2)))
        if a.a1 is None:
            assert row.rmse is row.bias is row.r2 is None
            continue
        left = d.y - (a.a1 * (d.t_ext - d.t_in) + a.a2 * d.power_kw + a.a3 * d.solar_kw_m2 + a.a4 * d.t_in)
        want = np.sqrt(np.mean(left**2)), left.mean(), 1 - (left**2).sum() / (len(d) * d.y.var(ddof=0))
        assert (row.rmse, row.bias, row.r2) == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert row.rmse >= got[test, test].rmse - 1e-12


def plain_correlation(x: np.ndarray, y: np.ndarray) -> tuple[int, float | None]:
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    return len(x), None if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0 else float(np.corrcoef(x, y)[0, 1])


def test_lagged_correlations_cross_blocks(spark):
    r = np.random.default_rng(4)
    values = np.cumsum(r.normal(size=(500, 3)), axis=0) + 1000
    values[r.random(values.shape) < 0.1] = np.nan
    values[:, 2] = np.where(np.isnan(values[:, 2]), np.nan, 21.1)
    rows = [("a", i, *(None if np.isnan(v) else float(v) for v in row)) for i, row in enumerate(values)] + [("b", i, 1.0 * i, 2.0, None) for i in range(3)]
    table = spark.createDataFrame(rows, "k string, t int, u double, v double, w double").repartition(5)
    got = {(x.k, x.leader, x.follower, x.lag): (x.n, x["corr"]) for x in lagged_correlations(table, ["k"], "t", ["u", "v", "w"], 144, F.floor(F.col("t") / 70), 150).collect()}
    for i, a in enumerate("uvw"):
        for j, b in enumerate("uvw"):
            for lag in (1, 2, 69, 143, 144):
                n, corr = plain_correlation(values[:-lag, i], values[lag:, j])
                assert got["a", a, b, lag] == (n, pytest.approx(corr) if corr is not None else None)
    assert got["b", "u", "u", 1] == (2, pytest.approx(1)) and got["b", "u", "u", 2] == (1, None) and got["b", "u", "v", 1][1] is None


def test_sensor_lags_have_every_row(spark, logs):
    got = thermal.sensor_lag_correlations(spark, logs).cache()
    assert got.count() == 4 * 49 * 144 and got.where("period = 'P4' and (n > 0 or corr is not null)").count() == 0
    one = {(r.period, r.channel_a): r["corr"] for r in thermal.sensor_correlations(spark, logs).where("lag = 1").collect()}
    for r in got.where("lag = 1 and leader = follower").collect():
        assert r["corr"] == (pytest.approx(one[r.period, r.leader]) if one[r.period, r.leader] is not None else None)
