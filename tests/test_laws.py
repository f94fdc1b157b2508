"""Laws of the sampling, ranking, model and loading jobs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from enerlytics.operators import ranking, stats
from enerlytics.operators.ranking import ordered_cumsum, row_number_by
from enerlytics.plans import thermal

from .conftest import MEDIUM


def test_bucketed_row_numbers_match_a_sort(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 2000), "v": rng.integers(0, 50, 2000).astype(float), "id": np.arange(2000)})
    df = spark.createDataFrame(pdf)
    got = row_number_by(df, ["g"], F.col("v"), ["id"], descending=True).toPandas().set_index("id").rn
    want = pdf.sort_values(["g", "v", "id"], ascending=[True, False, True]).groupby("g").cumcount() + 1
    assert (got.sort_index() == want.sort_index()).all()


def test_running_sums_match_cumsum(spark):
    pdf = pd.DataFrame({"k": ["a"] * 300 + ["b"] * 200, "t": list(range(300)) + list(range(200)), "x": np.arange(500) % 7})
    out = ordered_cumsum(spark.createDataFrame(pdf), ["k"], F.col("t").cast("double"), [], {"c": F.col("x")}).toPandas()
    out = out.sort_values(["k", "t"])
    assert (out.c.to_numpy() == pdf.sort_values(["k", "t"]).groupby("k").x.cumsum().to_numpy()).all()


def test_large_inputs_are_cut_again_and_spread_without_changing_ranks(spark, monkeypatch):
    """Limits of one byte make small rows take the way of large ones: several cuts, and lookups without broadcast."""
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": [None, "a", "a", "b"] * 500, "v": np.round(rng.lognormal(0, 3, 2000), 1), "id": np.arange(2000)})
    df = spark.createDataFrame(pdf, "g string, v double, id long")
    monkeypatch.setattr(ranking, "bucket_levels", lambda rows, buckets: 3)
    monkeypatch.setattr(stats, "sized_broadcast", lambda small: small)
    got = ordered_cumsum(df, ["g"], F.col("v"), ["id"], {"rn": F.lit(1)}, buckets=5).toPandas().set_index("id").rn
    want = pdf.sort_values(["v", "id"]).groupby("g", dropna=False).cumcount() + 1
    assert (got.sort_index() == want.sort_index()).all()
    quantiles = {r.g: (r.n, r.lo, r.mid, r.hi) for r in stats.exact_quantiles(df, ["g"], "v", [0, 0.37, 1], ["lo", "mid", "hi"]).collect()}
    for g, own in pdf.groupby("g", dropna=False).v:
        np.testing.assert_allclose(quantiles[None if pd.isna(g) else g], [len(own), own.min(), own.quantile(0.37), own.max()])


def test_number_of_cuts_follows_the_input(spark, monkeypatch):
    df = spark.range(10_000)
    assert ranking.bucket_levels(df, 64) == 1
    monkeypatch.setattr(ranking, "BUCKET_BYTES", 10)
    assert ranking.bucket_levels(df, 64) == 3


def test_quantiles_of_many_distinct_values_are_exact(spark):
    df = spark.range(2_000_000).select((F.col("id") * 7919 % 2_000_003).cast("double").alias("v"))
    row = stats.exact_quantiles(df, [], "v", [0.25, 0.5], ["q1", "mid"]).first()
    assert (row.q1, row.mid) == tuple(np.quantile(np.arange(2_000_000) * 7919 % 2_000_003, [0.25, 0.5]))


def test_thermal_fit_matches_numpy(spark):
    fits = thermal.fit_thermal_free(spark, MEDIUM).toPandas()
    design = thermal.thermal_design(spark, MEDIUM).toPandas()
    for _, row in fits.iterrows():
        d = design[(design.dwelling_id == row.dwelling_id) & (design.period == row.period)]
        beta = np.linalg.lstsq(d[["x_ext", "power_kw", "solar_kw_m2", "t_in"]].to_numpy(), d.y.to_numpy(), rcond=None)[0]
        assert np.allclose([row.a1, row.a2, row.a3, row.a4], beta, rtol=1e-6)
        assert row.n == len(d)


def test_bounded_thermal_fit_respects_bounds(spark):
    fits = thermal.fit_thermal_bounded(spark, MEDIUM).toPandas()
    ok = fits[fits.status == "ok"]
    assert len(ok) and ((ok.a4 >= 1 - 1e-5 - 1e-12) & (ok.a4 <= 1 + 1e-12)).all()
