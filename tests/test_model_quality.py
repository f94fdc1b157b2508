"""Fit quality of the learned jobs on the sf0.01 tables.

These results have no closed form, so each job is held to what its data
supports: forecast errors, hold-out fit, the features that must matter and
the savings the readings carry.
"""

from __future__ import annotations

from enerlytics.plans import certificate_models, zones

from .conftest import MEDIUM


def test_zone_forecast_error(spark, tmp_path):
    pdf = zones.zone_load_forecast(spark, MEDIUM, target=str(tmp_path / "zones")).toPandas()
    assert len(pdf) > 0
    assert pdf.mape_pct.median() < 10


def test_one_best_penalty_per_zone(spark):
    pdf = zones.tune_zone_regularisation(spark, MEDIUM).toPandas()
    assert (pdf.groupby("zone_id").best.sum() == 1).all()


def test_certificate_models_fit(spark, tmp_path):
    pdf = certificate_models.epc_consumption_model(spark, MEDIUM, target=str(tmp_path / "epc")).toPandas()
    r2 = dict(zip(pdf.model, pdf.r2))
    assert r2["forest"] >= 0.4 and r2["linear"] >= 0.3


def test_impurity_importance_names_a_wall_or_efficiency_feature(spark):
    pdf = certificate_models.epc_impurity_importance(spark, MEDIUM).toPandas().sort_values("rank")
    assert (pdf.importance >= 0).all()
    top = pdf.feature.head(5).tolist()
    assert any("wall" in f or "eff" in f for f in top), top


def test_permutation_importance_ranks_walls_and_efficiency(spark):
    pdf = certificate_models.epc_permutation_importance(spark, MEDIUM).toPandas().set_index("feature")
    for name in ("walls_energy_eff", "current_energy_efficiency"):
        assert pdf.loc[name, "rank"] <= 3 and bool(pdf.loc[name, "significant"]), pdf


def test_retrofit_saves_and_groups_add_up(spark):
    impact = certificate_models.retrofit_impact(spark, MEDIUM).toPandas()
    assert impact.model_saving.mean() > 0
    groups = certificate_models.retrofit_impact_by_built_form(spark, MEDIUM).toPandas().set_index("built_form")
    assert groups.loc["ALL", "n"] == len(impact)
