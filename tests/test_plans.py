"""Plan shapes that keep the meter jobs cheap at scale.

Each test reads the physical plan Spark would run (adaptive execution off,
so the static plan shows exchange reuse) and checks the property that
matters when the readings are far larger than memory.
"""

from __future__ import annotations

import re

import pytest

from enerlytics.operators import curate, joins
from enerlytics.plans import  meters, thermal
from enerlytics.sources.tables import read_table

from .conftest import SMALL


@pytest.fixture()
def static_plan(spark):
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    yield plan
    spark.conf.set("spark.sql.adaptive.enabled", previous)


def _reading_scans(plan: str) -> int:
    return len(re.findall(r"FileScan parquet \[meter_id", plan))


def test_curation_filter_reaches_the_scan(spark):
    df = meters.curated_readings(spark, SMALL)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(meter_id), IsNotNull(building_id), IsNotNull(ts), IsNotNull(received_at)]" in text


@pytest.mark.parametrize("job", [meters.interpolate_readings, meters.meter_gap_report, meters.site_usage_load_shape])
def test_chunked_jobs_scan_and_cluster_readings_once(spark, static_plan, job):
    plan = static_plan(job(spark, SMALL))
    assert _reading_scans(plan) == 1, plan
    assert "ReusedExchange" in plan
    # Two tables are dealt by meter and month: the readings, and the one row per month that carries values across its edges.
    dealt = re.findall(r"- Exchange hashpartitioning\(meter_idx#\d+L, _chunk#\d+, \d+\).*\n.*Project \[(.*)\]", plan)
    assert len(dealt) == len(re.findall(r"- Exchange hashpartitioning\(meter_idx#\d+L, _chunk", plan)) == 2, plan
    assert len([columns for columns in dealt if re.search(r"\bts#", columns)]) == 1, plan


def test_late_report_combines_copies_then_clusters_once(spark, static_plan):
    plan = static_plan(meters.late_reading_report(spark, SMALL))
    exchanges = re.findall(r"- Exchange hashpartitioning\(([^)]*)\)", plan)
    clustered = [e for e in exchanges if re.fullmatch(r"meter_id#\d+, ts#\d+, \d+", e)]
    assert len(clustered) == 1 and len(exchanges) == 2, exchanges
    below_shuffles = plan[plan.rfind("Exchange hashpartitioning"):]
    assert "MapInArrow run" in below_shuffles, plan


def test_copies_collapse_before_the_first_shuffle(spark, static_plan):
    plan = static_plan(meters.curated_readings(spark, SMALL))
    below_shuffles = plan[plan.rfind("Exchange hashpartitioning"):]
    assert "MapInArrow run" in below_shuffles, plan
    assert len(re.findall(r"- Exchange", plan)) == 1, plan


def test_readings_are_not_sorted_before_the_shuffle(spark, static_plan):
    plan = static_plan(meters.curated_readings(spark, SMALL))
    assert "Sort" not in plan[plan.rfind("Exchange hashpartitioning"):], plan



def test_small_tables_are_broadcast_whatever_the_automatic_limit(spark):
    buildings = read_table(spark, SMALL, "buildings")
    assert joins.estimated_bytes(buildings) == joins.input_bytes(buildings) > 0
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = meters.curated_readings(spark, SMALL)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 2 and "SortMergeJoin" not in plan, plan



def test_readings_are_dealt_in_parts_of_bounded_size(spark, static_plan, monkeypatch):
    monkeypatch.setattr(curate, "TASK_READINGS", 500)
    n = read_table(spark, SMALL, "meter_readings").dropna(subset=["meter_id", "building_id"]).count()
    plan = static_plan(meters.interpolate_readings(spark, SMALL))
    assert re.search(rf"hashpartitioning\(meter_idx#\d+L, _chunk#\d+, {-(-n // 500)}\), REPARTITION_BY_NUM", plan), plan


def test_simulated_steps_are_dealt_by_their_number(spark, static_plan, monkeypatch):
    monkeypatch.setattr(thermal, "TASK_STEPS", 100)
    n = -(-read_table(spark, SMALL, "heating_plans").count() // 100)
    dealt = re.findall(r"hashpartitioning\([^)]*, (\d+)\), REPARTITION_BY_NUM", static_plan(thermal.rc_model_simulation(spark, SMALL)))
    assert dealt == [str(n)] * 3  # both sides of the join with the plans, then whole series
