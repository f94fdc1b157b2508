"""File ingest: text stays text, wall-clock times stay as written, and reruns return what the input holds."""

from __future__ import annotations

import datetime
from pyspark.sql import types as T
from enerlytics.sources.tables import long_readings, read_csv_table


def test_csv_files_named_after_dwellings(spark, tmp_path):
    # Made-up logs; 01:30 does not exist in London on this day.
    (tmp_path / "007.csv").write_text("When,Count,Power\n2016-03-27 01:30,2.5,1.5\n2016-03-27 02:30,3.0,N/A\njunk,x,\n")
    (tmp_path / "home.b.csv").write_text("when,count,power\n2016-03-27 00:30,4,2\n")
    schema = T.StructType([T.StructField("when", T.TimestampNTZType()), T.StructField("count", T.IntegerType()), T.StructField("power", T.DoubleType())])
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        got = read_csv_table(spark, str(tmp_path), schema, timestamp_format="yyyy-MM-dd HH:mm", id_column="dwelling_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    at = lambda h: datetime.datetime(2016, 3, 27, h, 30)
    assert {tuple(r) for r in got} == {("007", at(1), None, 1.5), ("007", at(2), 3, None), ("007", None, None, None), ("home.b", at(0), 4, 2.0)}


def test_wide_exports_become_long(spark):
    wide = spark.createDataFrame([("t1", "1.5", None), ("t2", "x", "2")], "ts string, `a.1` string, b string")
    assert {tuple(r) for r in long_readings(wide).collect()} == {("t1", "a.1", 1.5), ("t1", "b", None), ("t2", "a.1", None), ("t2", "b", 2.0)}
