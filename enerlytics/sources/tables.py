"""Raw table schemas, readers and writers.

Every raw table is read with a declared schema, never inferred, so a job's
output types do not depend on the data it happens to see.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "meter_readings": _schema(
        ("meter_id", _S), ("building_id", _S), ("meter", _S), ("ts", _TS), ("kwh", _D), ("received_at", _TS)
    ),
    "buildings": _schema(
        ("building_id", _S), ("site_id", _S), ("primaryspaceusage", _S), ("sub_primaryspaceusage", _S),
        ("sqm", _D), ("yearbuilt", _I), ("timezone", _S),
    ),
    "weather": _schema(
        ("site_id", _S), ("ts", _TS), ("air_temperature", _D), ("dew_temperature", _D), ("cloud_coverage", _D),
        ("precip_depth_1hr", _D), ("sea_lvl_pressure", _D), ("wind_direction", _D), ("wind_speed", _D),
    ),
    "certificates": _schema(
        ("lmk_key", _S), ("address1", _S), ("postcode", _S), ("uprn", _L), ("property_type", _S),
        ("built_form", _S), ("current_energy_rating", _S), ("potential_energy_rating", _S),
        ("current_energy_efficiency", _L), ("potential_energy_efficiency", _L),
        ("energy_consumption_current", _D), ("energy_consumption_potential", _D),
        ("lighting_cost_current", _D), ("lighting_cost_potential", _D), ("heating_cost_current", _D),
        ("heating_cost_potential", _D), ("hot_water_cost_current", _D), ("total_floor_area", _D),
        ("walls_description", _S), ("walls_energy_eff", _S), ("roof_energy_eff", _S),
        ("mainheat_description", _S), ("mainheat_energy_eff", _S), ("hot_water_energy_eff", _S),
        ("lighting_energy_eff", _S), ("main_fuel", _S), ("inspection_date", T.DateType()),
        ("lodgement_datetime", _TS),
    ),
    "households": _schema(
        ("household_id", _L), ("fpLILEEflg", _I), ("fpfullinc", _D), ("fuelexpn", _D), ("Unoc", _S),
        ("Ageyng", _S), ("Ageold", _S), ("gorehs", _S), ("tenure4x", _S), ("DWtype", _S), ("emphrp3x", _S),
        ("ethhrp2x", _S), ("EPC", _S), ("hhcompx", _S), ("dfvuln", _S),
    ),
    "thermal_logs": _schema(
        ("dwelling_id", _S), ("period", _S), ("ts", _TS), ("p_tot_w", _D), ("solar_w_m2", _D),
        ("t_external", _D), ("t_average", _D), ("t_thermostat", _D), ("t_bed1", _D), ("t_living", _D),
    ),
    "end_uses": _schema(
        ("dwelling_id", _S), ("scenario", _S), ("ts", _TS), ("end_use", _S), ("power_kw", _D), ("t_ext", _D)
    ),
    "heating_schedules": _schema(
        ("dwelling_id", _S), ("scenario", _S), ("ts", _TS), ("power_kw", _D), ("t_end", _D)
    ),
    "heating_plans": _schema(("dwelling_id", _S), ("scenario", _S), ("ts", _TS), ("power_kw", _D)),
    "climate_normals": _schema(("site_id", _S), ("month", _I), ("hdd", _D), ("cdd", _D)),
    "tariffs": _schema(("tariff", _S), ("hour", _I), ("price", _D)),
    "zone_load": _schema(("zone_id", _S), ("ts", _TS), ("load", _D)),
    "station_temps": _schema(("station_id", _S), ("ts", _TS), ("temp", _D)),
    "stock_trends": _schema(
        ("area", _S), ("year", _I), ("advanced", _D), ("emerging", _D), ("energy_intensity", _D),
        ("residential", _D), ("non_residential", _D),
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# Text that stands for a missing value in exported CSV files.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "-nan")


def _null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    return F.when(~F.trim(c).isin(list(tokens)), c)


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    null_tokens: Sequence[str] = NULL_TOKENS,
    timestamp_format: str | None = None,
    id_column: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a header CSV into ``schema``.

    Columns are first read as text so that every null token (``nullValue``
    accepts only one) can be blanked, then cast with ``try_cast`` so junk
    becomes null instead of failing the job; so does a fraction in a whole-number
    column. Wall-clock times stay as written in any session time zone. Header
    names are matched case-insensitively to the schema.

    ``id_column`` adds the name of each row's file, without its ending, for folders
    with one file per dwelling or meter. Large files are split across tasks unless
    ``multi_line`` allows line breaks inside quoted values.
    """
    raw = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').csv(path)
    by_lower = {c.lower(): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        text = _null_if_token(F.col(f"`{source}`"), null_tokens)
        if isinstance(field.dataType, T.StringType):
            cols.append(text.alias(field.name))
        elif isinstance(field.dataType, T.TimestampNTZType) and timestamp_format:
            options = {"timestampNTZFormat": timestamp_format, "sep": "\u0001"}
            cols.append(F.from_csv(F.trim(text), "ts timestamp_ntz", options)["ts"].alias(field.name))
        elif isinstance(field.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            number = F.trim(text).try_cast("decimal(38,10)")
            cols.append(F.when(number == F.floor(number), number.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.trim(text).try_cast(field.dataType).alias(field.name))
    if id_column:
        cols.insert(0, F.regexp_replace("_metadata.file_name", r"\.[^.]*$", "").alias(id_column))
    return raw.select(*cols)


def long_readings(wide: DataFrame, time_column: str = "ts", id_column: str = "meter_id", value_column: str = "kwh") -> DataFrame:
    """Exports with one column per meter as one row per time and meter; values that are no number become null."""
    meters = [c for c in wide.columns if c != time_column]
    values = wide.select(time_column, *[F.col(f"`{c}`").cast("string").try_cast("double").alias(c) for c in meters])
    return values.unpivot([time_column], [f"`{c}`" for c in meters], id_column, value_column)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    mode: str = "overwrite",
    header: bool = True,
) -> None:
    """Write ``df`` to ``path``.

    With ``partition_by`` an overwrite is dynamic: only the partitions
    present in ``df`` are replaced.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", header).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)


def read_partitions(spark: SparkSession, path: str, written: DataFrame, partition: str, present: DataFrame) -> DataFrame:
    """The partitions of ``path`` whose value is in ``present`` (one column), with the column types of ``written``.

    Partitions of earlier runs stay on disk but are not returned, and text values such as ``007`` stay text. ``present``
    is broadcast: it has one row per partition folder.
    """
    values = present.toDF("present").distinct()
    return spark.read.schema(written.schema).parquet(path).join(F.broadcast(values), F.col(partition).eqNullSafe(F.col("present")), "left_semi")
