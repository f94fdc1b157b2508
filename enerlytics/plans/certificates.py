"""Energy-certificate jobs: curation, data-quality reports and consumption statistics.

Unless stated otherwise each job counts a certificate once: repeated rows
of one ``lmk_key`` are exact copies and collapse to one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import HEATING_SYSTEMS, WALL_RULES, classify_text, contains_any
from ..operators.stats import (
    bin_edge, bin_index, histogram_bounds, box_stats, describe_categorical, describe_numeric, exact_quantiles, group_stats, histogram, null_profile,
    numeric_columns, rank_by, text_columns,
)
from ..session import output_dir
from ..sources.tables import SCHEMAS, read_table, write_table

RATINGS = ("A", "B", "C", "D", "E", "F", "G")
UNIQUE_CERTIFICATES_CTE = "certs AS (SELECT DISTINCT * FROM certificates)"
_NUMERIC = numeric_columns(SCHEMAS["certificates"])
_TEXT = [c for c in text_columns(SCHEMAS["certificates"]) if c != "lmk_key"]


def certificates(spark: SparkSession, source: str) -> DataFrame:
    """Certificates with one row per ``lmk_key``."""
    return read_table(spark, source, "certificates").dropDuplicates(["lmk_key"])


# --- curation ---------------------------------------------------------------

INGEST_CERTIFICATES_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT lmk_key, uprn, property_type, built_form, current_energy_rating, current_energy_efficiency,
       energy_consumption_current, total_floor_area, walls_energy_eff, mainheat_description,
       energy_consumption_current - energy_consumption_potential AS consumption_saving,
       heating_cost_current - heating_cost_potential AS heating_cost_saving,
       lighting_cost_current - lighting_cost_potential AS lighting_cost_saving
FROM certs
WHERE current_energy_rating IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
  AND current_energy_efficiency BETWEEN 1 AND 100"""


def _invalid_reason() -> F.Column:
    rating_ok = F.coalesce(F.col("current_energy_rating").isin(list(RATINGS)), F.lit(False))
    eff_ok = F.coalesce(F.col("current_energy_efficiency").between(1, 100), F.lit(False))
    return (
        F.when(~rating_ok, F.lit("current_energy_rating not A to G"))
        .when(~eff_ok, F.lit("current_energy_efficiency outside 1 to 100"))
    )


def ingest_certificates(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Validate certificates, keep one row per key, derive savings and write the curated table.

    Invalid rows (rating not A to G, efficiency outside 1 to 100) are
    written to a quarantine table with the reason. Sentinel text is kept.
    """
    target = target or output_dir(spark, "curated_certificates", source)
    tagged = read_table(spark, source, "certificates").withColumn("reason", _invalid_reason())
    write_table(tagged.filter(F.col("reason").isNotNull()), f"{target}/quarantine")
    valid = tagged.filter(F.col("reason").isNull()).drop("reason").dropDuplicates(["lmk_key"])
    curated = valid.select(
        "lmk_key", "uprn", "property_type", "built_form", "current_energy_rating", "current_energy_efficiency",
        "energy_consumption_current", "total_floor_area", "walls_energy_eff", "mainheat_description",
        (F.col("energy_consumption_current") - F.col("energy_consumption_potential")).alias("consumption_saving"),
        (F.col("heating_cost_current") - F.col("heating_cost_potential")).alias("heating_cost_saving"),
        (F.col("lighting_cost_current") - F.col("lighting_cost_potential")).alias("lighting_cost_saving"),
    )
    write_table(curated, f"{target}/certificates")
    return spark.read.parquet(f"{target}/certificates")


# --- data-quality reports ---------------------------------------------------

CERTIFICATE_NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count(*) - count({f.name}) AS n_null, 100.0 * (count(*) - count({f.name})) / count(*) AS null_pct "
    f"FROM certificates"
    for f in SCHEMAS["certificates"].fields
) + ")"


def certificate_null_profile(spark: SparkSession, source: str) -> DataFrame:
    """Type, null count and null share of every certificate column over all rows."""
    return null_profile(read_table(spark, source, "certificates"))


CERTIFICATE_SPARSE_COLUMNS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) - count({f.name}) AS n_null, "
    f"count(*) - count({f.name}) <= 0 AS kept FROM certificates"
    for f in SCHEMAS["certificates"].fields
) + ")"


def certificate_sparse_columns(
    spark: SparkSession, source: str, max_nulls: int = 0, target: str | None = None
) -> DataFrame:
    """Which columns survive dropping columns with more than ``max_nulls`` nulls.

    The cleaned certificates (kept columns only) are written as a side
    table. Only one row of counts reaches the driver.
    """
    raw = read_table(spark, source, "certificates")
    report = null_profile(raw).select(
        "column_name", "n_null", (F.col("n_null") <= F.lit(max_nulls)).alias("kept")
    ).cache()
    kept = [r.column_name for r in report.filter("kept").select("column_name").collect()]
    target = target or output_dir(spark, "certificates_dense_columns", source)
    write_table(raw.select(*[c for c in raw.columns if c in kept]), target)
    return report


_INT_RANGES = (("byte", -128, 127), ("short", -32768, 32767), ("int", -(2**31), 2**31 - 1), ("long", -(2**63), 2**63 - 1))


def _narrow_type_sql(lo: str, hi: str) -> str:
    cases = " ".join(f"WHEN {lo} > {a} AND {hi} < {b} THEN '{name}'" for name, a, b in _INT_RANGES)
    return f"CASE WHEN {lo} IS NULL THEN 'bigint' {cases} ELSE 'bigint' END"


CERTIFICATE_TYPE_REPORT_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    (
        f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS source_type, "
        f"CAST(min({f.name}) AS DOUBLE) AS min_value, CAST(max({f.name}) AS DOUBLE) AS max_value, "
        + (
            _narrow_type_sql(f"min({f.name})", f"max({f.name})")
            if isinstance(f.dataType, T.LongType)
            else f"'{f.dataType.simpleString()}'"
        )
        + " AS narrow_type FROM certificates"
    )
    for f in SCHEMAS["certificates"].fields
    if f.name in _NUMERIC
) + ")"


def _narrow_type(kind: T.DataType, lo: F.Column, hi: F.Column) -> F.Column:
    if not isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.lit(kind.simpleString())
    expr = F.lit(kind.simpleString())
    for name, a, b in reversed(_INT_RANGES):
        expr = F.when((lo > F.lit(a)) & (hi < F.lit(b)), F.lit(name)).otherwise(expr)
    return F.when(lo.isNull(), F.lit(kind.simpleString())).otherwise(expr)


def certificate_type_report(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Range and narrowest holding type of each numeric column; writes a narrowed copy.

    An integer column narrows to the first of byte, short, int and long whose
    range strictly contains its min and max; floating-point columns stay
    double. The ranges come from one aggregate pass.
    """
    raw = read_table(spark, source, "certificates")
    kinds = {f.name: f.dataType for f in raw.schema.fields}
    ranges = raw.agg(
        *[F.min(c).cast("double").alias(f"{c}__min") for c in _NUMERIC],
        *[F.max(c).cast("double").alias(f"{c}__max") for c in _NUMERIC],
    )
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(kinds[c].simpleString()).alias("source_type"),
            F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
            _narrow_type(kinds[c], F.col(f"{c}__min"), F.col(f"{c}__max")).alias("narrow_type"),
        )
        for c in _NUMERIC
    ]
    report = ranges.select(F.explode(F.array(*rows)).alias("r")).select("r.*").cache()
    casts = {r.column_name: r.narrow_type for r in report.select("column_name", "narrow_type").collect()}
    target = target or output_dir(spark, "certificates_narrowed", source)
    write_table(raw.select(*[F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in raw.columns]), target)
    return report


# --- summaries ------------------------------------------------------------

CERTIFICATE_NUMERIC_SUMMARY_SQL = f"WITH {UNIQUE_CERTIFICATES_CTE} SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, CAST(min({c}) AS DOUBLE) AS min, "
    f"quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM certs"
    for c in _NUMERIC
) + ")"


def certificate_numeric_summary(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric certificate column."""
    return describe_numeric(certificates(spark, source), _NUMERIC)


CERTIFICATE_CATEGORY_SUMMARY_SQL = f"WITH {UNIQUE_CERTIFICATES_CTE} SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, (SELECT count({c}) FROM certs) AS count,
       (SELECT count(DISTINCT {c}) FROM certs) AS n_distinct,
       (SELECT {c} FROM certs WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS top,
       (SELECT count(*) FROM certs WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1) AS freq"""
    for c in _TEXT
) + ")"


def certificate_category_summary(spark: SparkSession, source: str) -> DataFrame:
    """Non-null count, distinct count, most frequent value and its count per text column."""
    return describe_categorical(certificates(spark, source), _TEXT)


RATING_COUNTS_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT current_energy_rating, count(*) AS n, 100.0 * count(*) / (SELECT count(*) FROM certs) AS share_pct
FROM certs GROUP BY current_energy_rating"""


def rating_counts(spark: SparkSession, source: str) -> DataFrame:
    """Frequency of each current rating, null as its own bucket, most frequent first."""
    certs = certificates(spark, source)
    counts = certs.groupBy("current_energy_rating").agg(F.count(F.lit(1)).alias("n"))
    total = certs.agg(F.count(F.lit(1)).alias("total"))
    return (
        counts.crossJoin(total)
        .select("current_energy_rating", "n", (F.lit(100.0) * F.col("n") / F.col("total")).alias("share_pct"))
        .orderBy(F.col("n").desc(), F.col("current_energy_rating").asc_nulls_last())
    )


CATEGORY_COLUMNS = (
    "property_type", "built_form", "walls_energy_eff", "mainheat_energy_eff", "lighting_energy_eff",
    "hot_water_energy_eff", "roof_energy_eff",
)

CATEGORY_LEVELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, count(DISTINCT lmk_key) AS n FROM certificates "
    f"WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CATEGORY_COLUMNS
)


def category_levels(spark: SparkSession, source: str) -> DataFrame:
    """Distinct levels of the model's categorical columns, with certificates per level."""
    raw = read_table(spark, source, "certificates").select("lmk_key", *CATEGORY_COLUMNS)
    long = raw.unpivot("lmk_key", list(CATEGORY_COLUMNS), "column_name", "level").filter(F.col("level").isNotNull())
    return long.distinct().groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))


CONSUMPTION_BY_PROPERTY_TYPE_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT property_type, count(energy_consumption_current) AS n, avg(energy_consumption_current) AS mean,
       CASE WHEN count(energy_consumption_current) >= 2 THEN stddev_samp(energy_consumption_current) END AS std,
       quantile_cont(energy_consumption_current, 0.5) AS median
FROM certs GROUP BY property_type"""


def consumption_by_property_type(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample std and median of current consumption per property type."""
    stats = group_stats(certificates(spark, source), ["property_type"], "energy_consumption_current")
    return stats.select("property_type", "n", "mean", "std", "median")


def _wall_case_sql() -> str:
    whens = " ".join(f"WHEN contains(walls_description, '{frag}') THEN '{label}'" for frag, label in WALL_RULES)
    return f"CASE {whens} END"


CONSUMPTION_BY_WALL_TYPE_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
w AS (SELECT {_wall_case_sql()} AS wall_class, energy_consumption_current FROM certs),
g AS (SELECT wall_class, count(energy_consumption_current) AS n, avg(energy_consumption_current) AS mean_consumption
      FROM w WHERE wall_class IS NOT NULL GROUP BY wall_class)
SELECT *, CAST(row_number() OVER (ORDER BY mean_consumption ASC NULLS LAST, wall_class) AS INTEGER) AS rank FROM g"""


def _ranked_means(df: DataFrame, by: str) -> DataFrame:
    means = df.groupBy(by).agg(
        F.count("energy_consumption_current").alias("n"), F.avg("energy_consumption_current").alias("mean_consumption")
    )
    return rank_by(means, "mean_consumption", by).withColumn("rank", F.col("rank").cast("int"))


def consumption_by_wall_type(spark: SparkSession, source: str) -> DataFrame:
    """Mean current consumption per wall class recoded from the wall text, lowest first."""
    certs = certificates(spark, source).withColumn("wall_class", classify_text("walls_description", WALL_RULES))
    return _ranked_means(certs.filter(F.col("wall_class").isNotNull()), "wall_class")


CONSUMPTION_BY_HEATING_TYPE_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
g AS (SELECT mainheat_description, count(energy_consumption_current) AS n,
             avg(energy_consumption_current) AS mean_consumption
      FROM certs WHERE {" OR ".join(f"contains(mainheat_description, '{h}')" for h in HEATING_SYSTEMS)}
      GROUP BY mainheat_description)
SELECT *, CAST(row_number() OVER (ORDER BY mean_consumption ASC NULLS LAST, mainheat_description) AS INTEGER) AS rank
FROM g"""


def consumption_by_heating_type(spark: SparkSession, source: str) -> DataFrame:
    """Mean current consumption per main heating text among the seven studied systems."""
    certs = certificates(spark, source).filter(contains_any("mainheat_description", HEATING_SYSTEMS))
    return _ranked_means(certs, "mainheat_description")


CONSUMPTION_BY_BUILT_FORM_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
g AS (SELECT built_form, count(energy_consumption_current) AS n, avg(energy_consumption_current) AS mean_consumption
      FROM certs WHERE built_form IS DISTINCT FROM 'NO DATA!' GROUP BY built_form)
SELECT *, CAST(row_number() OVER (ORDER BY mean_consumption ASC NULLS LAST, built_form ASC NULLS LAST) AS INTEGER)
  AS rank FROM g"""


def consumption_by_built_form(spark: SparkSession, source: str) -> DataFrame:
    """Mean current consumption per built form without the ``NO DATA!`` sentinel (nulls stay)."""
    certs = certificates(spark, source).filter(~F.col("built_form").eqNullSafe(F.lit("NO DATA!")))
    return _ranked_means(certs, "built_form")


CONSUMPTION_QUANTILE_99_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT NULL::VARCHAR AS current_energy_rating, count(energy_consumption_current) AS n,
       quantile_cont(energy_consumption_current, 0.99) AS q99
FROM certs WHERE energy_consumption_current IS NOT NULL
UNION ALL
SELECT current_energy_rating, count(energy_consumption_current), quantile_cont(energy_consumption_current, 0.99)
FROM certs WHERE energy_consumption_current IS NOT NULL AND current_energy_rating IS NOT NULL
GROUP BY current_energy_rating"""


def consumption_quantile_99(spark: SparkSession, source: str) -> DataFrame:
    """Linearly interpolated 99th percentile of current consumption, overall and per rating."""
    certs = certificates(spark, source)
    overall = exact_quantiles(certs, [], "energy_consumption_current", [0.99], ["q99"]).select(
        F.lit(None).cast("string").alias("current_energy_rating"), "n", "q99"
    )
    per = exact_quantiles(
        certs.filter(F.col("current_energy_rating").isNotNull()), ["current_energy_rating"],
        "energy_consumption_current", [0.99], ["q99"],
    )
    return overall.unionByName(per.select("current_energy_rating", "n", "q99"))


def _hist_sql(bins: int, by: str | None) -> str:
    keys = f"{by}, " if by else ""
    part = f"PARTITION BY {by}" if by else ""
    join = f"USING ({by})" if by else "ON true"
    return f"""WITH {UNIQUE_CERTIFICATES_CTE},
v AS (SELECT {keys}energy_consumption_current AS x FROM certs
      WHERE energy_consumption_current IS NOT NULL {f"AND {by} IS NOT NULL" if by else ""}),
b AS (SELECT {keys}count(*) AS total, avg(x) AS mean,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v {f"GROUP BY {by}" if by else ""}),
e AS (SELECT {keys}lo, hi, total, mean, i AS bin,
             lo + i * ((hi - lo) / {bins}) AS lower,
             CASE WHEN i + 1 >= {bins} THEN hi ELSE lo + (i + 1) * ((hi - lo) / {bins}) END AS upper
      FROM b, range({bins}) t(i)),
c AS (SELECT e.{by + ', e.' if by else ''}bin, count(v.x) AS n FROM e LEFT JOIN v
        ON {f"v.{by} = e.{by} AND " if by else ""} v.x >= e.lower AND (v.x < e.upper OR (e.bin = {bins} - 1 AND v.x <= e.upper))
      GROUP BY ALL)
SELECT {keys}CAST(bin AS INTEGER) AS bin, lower, upper, n, n / (total * (upper - lower)) AS density, mean
FROM e JOIN c USING ({keys}bin)"""


CONSUMPTION_HISTOGRAM_SQL = _hist_sql(50, None)
CONSUMPTION_HISTOGRAM_BY_RATING_SQL = (
    "SELECT current_energy_rating, bin, lower, upper, n, density FROM (" + _hist_sql(150, "current_energy_rating") + ")"
)


def consumption_histogram(spark: SparkSession, source: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of current consumption with counts, densities and the mean."""
    return histogram(certificates(spark, source), [], "energy_consumption_current", bins)


def consumption_histogram_by_rating(spark: SparkSession, source: str, bins: int = 150) -> DataFrame:
    """One histogram of current consumption per rating, each over its own range."""
    certs = certificates(spark, source).filter(F.col("current_energy_rating").isNotNull())
    hist = histogram(certs, ["current_energy_rating"], "energy_consumption_current", bins)
    return hist.select("current_energy_rating", "bin", "lower", "upper", "n", "density")


CONSUMPTION_BOX_BY_RATING_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
v AS (SELECT current_energy_rating AS r, energy_consumption_current AS x FROM certs
      WHERE current_energy_rating IS NOT NULL AND energy_consumption_current IS NOT NULL),
q AS (SELECT r, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY r),
w AS (SELECT q.*, min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
             max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high
      FROM q JOIN v USING (r) GROUP BY ALL)
SELECT w.r AS current_energy_rating, n, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.r = w.r AND (v.x < w.whisker_low OR v.x > w.whisker_high)) AS n_outliers
FROM w"""


def consumption_box_by_rating(spark: SparkSession, source: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of current consumption per rating."""
    certs = certificates(spark, source).filter(F.col("current_energy_rating").isNotNull())
    box = box_stats(certs, ["current_energy_rating"], "energy_consumption_current")
    return box.select("current_energy_rating", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


CONSUMPTION_VS_FLOOR_AREA_BINS_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
v AS (SELECT total_floor_area AS a, energy_consumption_current AS x FROM certs
      WHERE total_floor_area IS NOT NULL AND energy_consumption_current IS NOT NULL),
b AS (SELECT CASE WHEN min(a) = max(a) THEN min(a) - 0.5 ELSE min(a) END AS lo,
             CASE WHEN min(a) = max(a) THEN max(a) + 0.5 ELSE max(a) END AS hi FROM v),
e AS (SELECT i AS bin, lo + i * ((hi - lo) / 20) AS lower,
             CASE WHEN i + 1 >= 20 THEN hi ELSE lo + (i + 1) * ((hi - lo) / 20) END AS upper FROM b, range(20) t(i))
SELECT CAST(bin AS INTEGER) AS bin, lower, upper, count(*) AS n, avg(x) AS mean_consumption
FROM e JOIN v ON v.a >= e.lower AND (v.a < e.upper OR (e.bin = 19 AND v.a <= e.upper))
GROUP BY ALL"""


def consumption_vs_floor_area_bins(spark: SparkSession, source: str, bins: int = 20) -> DataFrame:
    """Consumption against floor area in equal-width area bins: count and mean per non-empty bin."""
    certs = certificates(spark, source).filter(
        F.col("total_floor_area").isNotNull() & F.col("energy_consumption_current").isNotNull()
    )
    bounds = histogram_bounds(certs, [], "total_floor_area", bins)
    vals = certs.crossJoin(F.broadcast(bounds.select("lo", "hi", "bins")))
    lo, hi, nb = F.col("lo"), F.col("hi"), F.col("bins")
    binned = vals.groupBy(bin_index(F.col("total_floor_area"), lo, hi, nb).alias("bin"), "lo", "hi", "bins").agg(
        F.count(F.lit(1)).alias("n"), F.avg("energy_consumption_current").alias("mean_consumption")
    )
    b = F.col("bin")
    return binned.select(
        b.cast("int").alias("bin"), bin_edge(b, lo, hi, nb).alias("lower"), bin_edge(b + 1, lo, hi, nb).alias("upper"),
        "n", "mean_consumption",
    )


CONSUMPTION_AREA_TREND_LINE_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT count(*) AS n,
       CASE WHEN count(DISTINCT total_floor_area) >= 2
            THEN regr_slope(energy_consumption_current, total_floor_area) END AS slope,
       CASE WHEN count(DISTINCT total_floor_area) >= 2
            THEN regr_intercept(energy_consumption_current, total_floor_area) END AS intercept
FROM certs WHERE total_floor_area IS NOT NULL AND energy_consumption_current IS NOT NULL"""


def consumption_area_trend_line(spark: SparkSession, source: str) -> DataFrame:
    """Least-squares line of current consumption on total floor area."""
    certs = certificates(spark, source).filter(
        F.col("total_floor_area").isNotNull() & F.col("energy_consumption_current").isNotNull()
    )
    y, x = "energy_consumption_current", "total_floor_area"
    spread = F.min(x) < F.max(x)
    return certs.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(spread, F.regr_slope(y, x)).alias("slope"),
        F.when(spread, F.regr_intercept(y, x)).alias("intercept"),
    )


TOP_SAVING_POTENTIAL_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE},
g AS (SELECT lmk_key, energy_consumption_current - energy_consumption_potential AS gap, current_energy_rating
      FROM certs WHERE energy_consumption_current - energy_consumption_potential IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY gap DESC, lmk_key) AS INTEGER) AS rank, lmk_key, gap, current_energy_rating
FROM g ORDER BY gap DESC, lmk_key LIMIT 15"""


def top_saving_potential(spark: SparkSession, source: str, k: int = 15) -> DataFrame:
    """The ``k`` certificates with the largest current-minus-potential consumption gap."""
    gap = F.col("energy_consumption_current") - F.col("energy_consumption_potential")
    top = (
        certificates(spark, source)
        .select("lmk_key", gap.alias("gap"), "current_energy_rating")
        .filter(F.col("gap").isNotNull())
        .orderBy(F.col("gap").desc(), F.col("lmk_key").asc())
        .limit(k)
    )
    return rank_by(top, "gap", "lmk_key", ascending=False).select(
        F.col("rank").cast("int").alias("rank"), "lmk_key", "gap", "current_energy_rating"
    )


DWELLING_CERTIFICATE_HISTORY_SQL = f"""WITH {UNIQUE_CERTIFICATES_CTE}
SELECT uprn, lmk_key, CAST(row_number() OVER w AS INTEGER) AS sequence, inspection_date,
       lead(inspection_date) OVER w AS superseded_on, lead(lmk_key) OVER w IS NULL AS is_current, current_energy_rating,
       lag(current_energy_rating) OVER w AS previous_rating,
       current_energy_efficiency - lag(current_energy_efficiency) OVER w AS efficiency_change,
       energy_consumption_current - lag(energy_consumption_current) OVER w AS consumption_change
FROM certs WHERE uprn IS NOT NULL
WINDOW w AS (PARTITION BY uprn ORDER BY inspection_date, lodgement_datetime, lmk_key)"""


def dwelling_certificate_history(spark: SparkSession, source: str) -> DataFrame:
    """Each property's certificates in time: which is current, and what changed since the one before.

    Certificates without a property number are left out. Certificates of one
    day follow their lodgement time, then their key.
    """
    certs = certificates(spark, source).filter(F.col("uprn").isNotNull())
    w = Window.partitionBy("uprn").orderBy("inspection_date", "lodgement_datetime", "lmk_key")
    return certs.select(
        "uprn", "lmk_key", F.row_number().over(w).alias("sequence"), "inspection_date",
        F.lead("inspection_date").over(w).alias("superseded_on"), F.lead("lmk_key").over(w).isNull().alias("is_current"),
        "current_energy_rating", F.lag("current_energy_rating").over(w).alias("previous_rating"),
        (F.col("current_energy_efficiency") - F.lag("current_energy_efficiency").over(w)).alias("efficiency_change"),
        (F.col("energy_consumption_current") - F.lag("energy_consumption_current").over(w)).alias("consumption_change"),
    )
