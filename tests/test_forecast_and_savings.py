"""Forecasts per building use, savings as metered, nested models and approximate reports, against plain calculations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from enerlytics.plans import certificate_models, meters
from enerlytics.sources.tables import read_table, table_path
from tests.conftest import MEDIUM, SMALL


@pytest.fixture(scope="module")
def spiked(spark, tmp_path_factory):
    """The medium tables with one made-up register roll-over in the reporting period of every meter."""
    folder = str(tmp_path_factory.mktemp("spiked"))
    raw = read_table(spark, MEDIUM, "meter_readings")
    spike = (F.col("ts") == F.to_timestamp_ntz(F.lit("2017-08-01 12:00:00"))) & F.col("kwh").isNotNull()
    raw.withColumn("kwh", F.when(spike, 99999.0).otherwise(F.col("kwh"))).write.parquet(table_path(folder, "meter_readings"))
    for name in ("buildings", "weather"):
        read_table(spark, MEDIUM, name).write.parquet(table_path(folder, name))
    return folder


def test_nested_feature_sets_by_least_squares(spark):
    got = certificate_models.compare_feature_sets(spark, MEDIUM).orderBy("feature_set").toPandas()
    assert got.n_train.nunique() == got.n_test.nunique() == 1 and (got.train_rss.diff().dropna() <= 1e-6 * got.train_rss[0]).all()
    rows = certificate_models.certificates(spark, MEDIUM).where("energy_consumption_current is not null and built_form <> 'NO DATA!' and walls_energy_eff <> 'N/A' and mainheat_energy_eff <> 'N/A' and property_type is not null")
    held_out = certificate_models.hash_uniform(certificate_models.SEED, "lmk_key") < F.lit(certificate_models.TEST_SHARE)
    data = rows.withColumn("held_out", held_out).toPandas()
    train, test = data[~data.held_out], data[data.held_out]
    assert (len(train), len(test)) == (got.n_train[0], got.n_test[0])
    for i, factors in enumerate(certificate_models.FEATURE_SETS):
        own = pd.get_dummies(train[list(factors)]).assign(one=1.0).astype(float)
        beta = np.linalg.lstsq(own, train.energy_consumption_current, rcond=None)[0]
        assert got.train_rss[i] == pytest.approx(((train.energy_consumption_current - own @ beta) ** 2).sum())
        assert set(test[factors[-1]]) <= set(train[factors[-1]])
        other = pd.get_dummies(test[list(factors)]).assign(one=1.0).reindex(columns=own.columns, fill_value=0.0).astype(float)
        assert got.test_rss[i] == pytest.approx(((test.energy_consumption_current - other @ beta) ** 2).sum())


def test_approximate_reports_are_close(spark):
    raw = meters.curated_readings(spark, SMALL).join(read_table(spark, SMALL, "buildings"), "building_id")
    exact = raw.groupBy("site_id", F.col("ts").cast("date").alias("day")).agg(F.countDistinct("meter_id").alias("exact"))
    got = meters.approx_active_meters(spark, SMALL)
    n = next(c for c in got.columns if c not in ("site_id", "day", "date"))
    both = got.withColumnRenamed("date", "day").join(exact, ["site_id", "day"]).toPandas()
    assert len(both) == got.count() and (np.abs(both[n] - both.exact) <= np.maximum(1, 0.1 * both.exact)).all()
