"""Heating simulations, normalised consumption and recent forecasts against plain calculations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from enerlytics.plans import normalised, thermal, zones

from .conftest import ODD, SMALL


@pytest.mark.parametrize("root", [SMALL, ODD], ids=["small", "odd"])
def test_simulation_equals_a_step_by_step_rollout(spark, root):
    series = ["dwelling_id", "period", "scenario"]
    got = thermal.rc_model_simulation(spark, root).toPandas()
    assert len(got) and not got.duplicated([*series, "ts"]).any()
    coefs = thermal.fit_thermal_bounded(spark, root).toPandas().set_index(["dwelling_id", "period"])
    logs = thermal.curated_thermal(spark, root).toPandas().sort_values("ts")
    for key, rows in got.sort_values("ts").groupby(series):
        a1, a2, a3, a4 = coefs.loc[key[:2], ["a1", "a2", "a3", "a4"]].astype(float)
        own = logs[(logs.dwelling_id == key[0]) & (logs.period == key[1])].set_index("ts")[["t_ext", "solar_kw_m2"]]
        own = own.reset_index(drop=False).assign(
            t_ext=own.t_ext.reset_index(drop=True).interpolate(), solar_kw_m2=own.solar_kw_m2.reset_index(drop=True).interpolate()
        ).set_index("ts").loc[rows.ts]
        state, want = rows.t_in.iloc[0], []
        for t_ext, sun, power in zip(own.t_ext, own.solar_kw_m2, rows.power_kw):
            state = a1 * (t_ext - state) + a2 * power + a3 * sun + a4 * state
            want.append(state)
        np.testing.assert_allclose(rows.t_multi_step, want, rtol=1e-9)
        assert np.isnan(want[0]) or rows.t_one_step.iloc[0] == pytest.approx(rows.t_multi_step.iloc[0])


def test_ridge_penalty_acts_on_scaled_features(spark):
    got = zones.tune_zone_regularisation(spark, SMALL, penalties=(0.1, 100.0)).toPandas()
    fold = F.pmod(F.xxhash64(F.lit("fold:42"), F.col("ts")), F.lit(zones.FOLDS)).alias("fold")
    rows = zones.zone_design(spark, SMALL, shifted=False).where("period = 'train'").select("zone_id", fold, "x", "y").toPandas()
    zone = got.zone_id.min()
    rows = rows[rows.zone_id == zone]
    design = np.zeros((len(rows), zones.N_TERMS + 1))
    for at, entries in enumerate(rows.x):
        for e in entries:
            design[at, e["i"]] = e["v"]
    low, high = design.min(axis=0), design.max(axis=0)
    scaled = (design - low) / np.where(high > low, high - low, 1)
    scaled[:, 0] = 1
    y, fold = rows.y.to_numpy(), rows.fold.to_numpy()
    for penalty in (0.1, 100.0):
        free = np.diag([0.0] + [penalty] * zones.N_TERMS)
        errors = []
        for f in range(zones.FOLDS):
            x = scaled[fold != f]
            beta = np.linalg.solve(x.T @ x + free, x.T @ y[fold != f])
            errors.append(np.mean((y[fold == f] - scaled[fold == f] @ beta) ** 2))
        assert got[(got.zone_id == zone) & (got.penalty == penalty)].cv_mse.item() == pytest.approx(np.mean(errors), rel=1e-3)
