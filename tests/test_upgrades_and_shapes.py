"""Upgrade plans, typical load shapes and resampled classifiers against plain calculations and the laws they keep."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from enerlytics.plans import certificate_models, load_shapes, schedules

from .conftest import MEDIUM, ODD


def test_price_of_comfort_of_known_schedules(spark, tmp_path):
    # Made-up schedules of one hour a day: (scenario, power, squared degrees outside the band).
    day = dt.datetime(2024, 1, 1, 5)
    plans = [("warm", 3.0, 0.0), ("cool", 2.0, 4.0), ("same", 3.0, 0.0), ("strong", 9.0, 0.0)]
    rows = [("d", s, day, kw, 20.0 - v**0.5) for s, kw, v in plans] + [("e", "cool", day, 1.0, 19.0)]
    spark.createDataFrame(rows, "dwelling_id string, scenario string, ts timestamp_ntz, power_kw double, t_end double").write.parquet(
        f"{tmp_path}/heating_schedules.parquet")
    spark.createDataFrame([("flat", 5, 6.0), ("gap", 6, 6.0)], "tariff string, hour int, price double").write.parquet(f"{tmp_path}/tariffs.parquet")
    got = {r.dwelling_id: r for r in schedules.price_of_comfort(spark, str(tmp_path)).collect()}
    assert got.keys() == {"d", "e"} and got["d"].tariff == "flat"
    assert (got["d"].cheapest_scenario, got["d"].comfortable_scenario) == ("cool", "same")
    assert (got["d"].lowest_cost, got["d"].extra_cost, got["d"].min_weight) == pytest.approx((2.0, 1.0, 0.25))
    assert got["e"].lowest_cost == pytest.approx(1.0)
    assert (got["e"].comfortable_scenario, got["e"].comfortable_cost, got["e"].extra_cost, got["e"].min_weight) == (None,) * 4


def test_action_plan_agrees_with_the_wall_retrofit(spark):
    plan = certificate_models.retrofit_action_plan(spark, MEDIUM).toPandas()
    walls = plan[(plan.action == "walls_energy_eff") & (plan.from_level == "Poor")].set_index("lmk_key").sort_index()
    impact = certificate_models.retrofit_impact(spark, MEDIUM).toPandas().set_index("lmk_key").sort_index()
    assert list(walls.index) == list(impact.index)
    for name in ("predicted_before", "predicted_after", "saving", "model_saving"):
        assert np.allclose(walls[name], impact[name])
    rows = {r.lmk_key: r for r in certificate_models.model_rows(spark, MEDIUM).collect()}
    want = {(k, c, r[c]) for k, r in rows.items() for c in certificate_models.ORDINAL if r[c] in ("Poor", "Average")}
    assert set(zip(plan.lmk_key, plan.action, plan.from_level)) == want and len(plan) == len(want)
    assert (plan.groupby("lmk_key").predicted_before.nunique() == 1).all()
    ordered = plan.sort_values(["lmk_key", "predicted_after", "action"])
    assert (ordered["rank"] == ordered.groupby("lmk_key").cumcount() + 1).all()
    mean = plan.groupby("action").model_saving.mean()
    assert mean["walls_energy_eff"] > max(0, mean["lighting_energy_eff"])


@pytest.mark.parametrize("root", [MEDIUM, ODD], ids=["medium", "odd"])
def test_days_lie_nearest_to_their_own_shape(spark, tmp_path, root):
    got = load_shapes.daily_load_clusters(spark, root, target=str(tmp_path / "shapes")).toPandas()
    days = load_shapes.daily_shapes(load_shapes.curated_readings(spark, root, chunked=True)).toPandas()
    both = got.merge(days, on=["meter_id", "day"])
    assert len(both) == len(got) == len(days) > 0
    shape = np.stack(both["shape"])
    assert np.allclose(shape.sum(axis=1), 1)
    centres = np.stack([shape[both.cluster == c].mean(axis=0) for c in (1, 2, 3, 4)])
    apart = np.sqrt(((shape[:, None] - centres) ** 2).sum(axis=2))
    own = apart[np.arange(len(both)), both.cluster - 1]
    assert np.allclose(own, both.distance) and (own <= apart.min(axis=1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() <= ((shape - shape.mean(axis=0)) ** 2).sum() / 2
    written = spark.read.parquet(str(tmp_path / "shapes" / "clusters")).orderBy("cluster").collect()
    assert [r.n_days for r in written] == [(both.cluster == c).sum() for c in (1, 2, 3, 4)] == sorted((r.n_days for r in written), reverse=True)
    assert np.allclose([r.mean_shape for r in written], centres)


def test_incomplete_days_have_no_shape(spark):
    # Made-up readings: a full day, one with a roll-over, one with two readings in an hour, and one without energy.
    rows = [(m, dt.datetime(2024, 1, 1, h), 1.0 + (h == 7)) for m in ("full", "rolled", "twice") for h in range(24)]
    rows = [(m, t, 99999.0 if m == "rolled" and t.hour == 3 else v) for m, t, v in rows] + [("twice", dt.datetime(2024, 1, 1, 5, 30), 1.0)]
    rows += [("off", dt.datetime(2024, 1, 1, h), 0.0) for h in range(24)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "meter_id string, ts timestamp_ntz, kwh double, _chunk int")
    got = load_shapes.daily_shapes(frame).collect()
    assert [r.meter_id for r in got] == ["full"] and got[0]["shape"] == pytest.approx([(1 + (h == 7)) / 25 for h in range(24)])
