"""Certificate models: what drives consumption, and what a wall retrofit would save.

Rows are certificates (one per key) with a current consumption and all
eight features; the ``NO DATA!`` built form and ``N/A`` ratings are
removed. A seeded hash of the key holds out about a third of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.cell_ols import cell_prediction, cell_sums, fit_cells
from ..operators.features import encoded_feature_names, one_hot_pipeline, ordinal
from ..operators.metrics import error_metrics, fit_metrics
from ..operators.ranking import hash_uniform, row_number_by
from ..operators.stats import group_stats
from ..session import output_dir
from .certificates import certificates

TARGET = "energy_consumption_current"
CATEGORICAL = ("property_type", "built_form")
ORDINAL = ("walls_energy_eff", "mainheat_energy_eff", "lighting_energy_eff", "hot_water_energy_eff")
NUMERIC = ("total_floor_area", "current_energy_efficiency")
RAW_FEATURES = (*CATEGORICAL, *ORDINAL, *NUMERIC)
TEST_SHARE = 0.33
SEED = 42
FOREST_TREES = 50


def model_rows(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Modelling rows with ordinal codes and a ``split`` column (about a third ``test``)."""
    certs = certificates(spark, source).filter(F.col(TARGET).isNotNull())
    certs = certs.filter(~F.col("built_form").eqNullSafe(F.lit("NO DATA!")))
    for c in ORDINAL:
        certs = certs.filter(~F.col(c).eqNullSafe(F.lit("N/A")))
    certs = certs.na.drop(subset=list(RAW_FEATURES))
    coded = certs.withColumns({f"{c}_ord": ordinal(c) for c in ORDINAL})
    split = F.when(hash_uniform(seed, "lmk_key") < F.lit(TEST_SHARE), F.lit("test")).otherwise(F.lit("train"))
    return coded.select("lmk_key", TARGET, "energy_consumption_potential", *RAW_FEATURES,
                        *[f"{c}_ord" for c in ORDINAL], split.alias("split"))


def _encoder() -> Pipeline:
    return one_hot_pipeline(CATEGORICAL, [f"{c}_ord" for c in ORDINAL], NUMERIC)


def candidate(kind: str, seed: int = SEED) -> Pipeline:
    """``linear`` (ordinary least squares) or ``forest`` pipeline on the encoded features."""
    if kind == "linear":
        # Full one-hot blocks beside an intercept are collinear; a vanishing
        # ridge term keeps the normal equations solvable and gives the
        # minimum-norm least-squares fit (the fitted values are unique).
        est = LinearRegression(featuresCol="features", labelCol=TARGET, regParam=1e-10, elasticNetParam=0.0,
                               solver="normal")
    else:
        est = RandomForestRegressor(featuresCol="features", labelCol=TARGET, numTrees=FOREST_TREES, maxDepth=8,
                                    minInstancesPerNode=2, seed=seed, maxMemoryInMB=1024)
    return Pipeline(stages=[*_encoder().getStages(), est])


def fitted(kind: str, on: str, rows: DataFrame) -> PipelineModel:
    """Fit ``kind`` on the ``train`` rows or on ``all`` rows."""
    return candidate(kind).fit(rows if on == "all" else rows.filter(F.col("split") == "train"))


def _test_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows).select("lmk_key", TARGET, F.col("prediction"))


def _holdout_report(kind: str, model: PipelineModel, train: DataFrame, test: DataFrame) -> DataFrame:
    scored = _test_scores(model, test)
    errs = error_metrics(scored, [], TARGET, "prediction")
    fit = fit_metrics(scored, [], TARGET, "prediction")
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return errs.crossJoin(fit.select("r2")).crossJoin(n_train).select(
        F.lit(kind).alias("model"), "n_train", F.col("n").alias("n_test"), "rmse", "mae", "r2"
    )


def epc_consumption_model(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Hold-out error of a linear and a forest model of current consumption; models are saved."""
    rows = model_rows(spark, source).cache()
    train, test = rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")
    target = target or output_dir(spark, "certificate_models", source)
    reports = []
    for kind in ("linear", "forest"):
        model = fitted(kind, "train", rows)
        model.write().overwrite().save(f"{target}/{kind}")
        reports.append(_holdout_report(kind, model, train, test))
    return reports[0].unionByName(reports[1])


def epc_impurity_importance(spark: SparkSession, source: str, k: int = 15) -> DataFrame:
    """The ``k`` most important encoded features of the forest (impurity importance, sums to 1)."""
    rows = model_rows(spark, source)
    model = fitted("forest", "train", rows)
    names = encoded_feature_names(model, CATEGORICAL, [f"{c}_ord" for c in ORDINAL], NUMERIC)
    names = [n[: -len("_ord")] if n.endswith("_ord") else n for n in names]
    weights = model.stages[-1].featureImportances.toArray().tolist()
    table = spark.createDataFrame(list(zip(names, [float(w) for w in weights])), "feature string, importance double")
    ranked = table.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def epc_permutation_importance(
    spark: SparkSession, source: str, repeats: int = 30, seed: int = SEED
) -> DataFrame:
    """Fall in hold-out R² of the forest when each raw feature is shuffled across hold-out rows.

    Repeat ``r`` pairs the hold-out row ranked ``k`` by one seeded hash with
    the row ranked ``k`` by a second hash seeded with ``r``; the first row
    takes the second row's value of the shuffled feature. Ranks come from
    bucketed running counts, and all 8 x ``repeats`` shuffled copies are
    scored in one pass.
    """
    rows = model_rows(spark, source).cache()
    model = fitted("forest", "train", rows)
    test = rows.filter(F.col("split") == "test")
    base_r2 = fit_metrics(_test_scores(model, test), [], TARGET, "prediction").select(F.col("r2").alias("base_r2"))
    keep = ["lmk_key", TARGET, *RAW_FEATURES, *[f"{c}_ord" for c in ORDINAL]]
    own = row_number_by(test.select(*keep).withColumn("_u", hash_uniform(f"{seed}:own", "lmk_key")), [], F.col("_u"),
                        ["lmk_key"], "_k").drop("_u")
    reps = test.select("lmk_key", *RAW_FEATURES, *[f"{c}_ord" for c in ORDINAL]).withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))
    )
    reps = reps.withColumn("_u", hash_uniform(seed, "repeat", "lmk_key"))
    donors = row_number_by(reps, ["repeat"], F.col("_u"), ["lmk_key"], "_k").drop("_u", "lmk_key")
    donors = donors.select("repeat", "_k", F.struct(*RAW_FEATURES, *[f"{c}_ord" for c in ORDINAL]).alias("donor"))
    paired = own.join(donors, "_k")
    variants = []
    for f in RAW_FEATURES:
        swapped = {f: F.col(f"donor.{f}")}
        if f in ORDINAL:
            swapped[f"{f}_ord"] = F.col(f"donor.{f}_ord")
        variants.append(F.struct(F.lit(f).alias("feature"), *[
            (swapped[c] if c in swapped else F.col(c)).alias(c) for c in [*RAW_FEATURES, *[f"{o}_ord" for o in ORDINAL]]
        ]))
    shuffled = paired.select("repeat", TARGET, F.explode(F.array(*variants)).alias("v")).select("repeat", TARGET, "v.*")
    scored = model.transform(shuffled)
    r2 = fit_metrics(scored, ["feature", "repeat"], TARGET, "prediction").crossJoin(base_r2)
    drops = r2.withColumn("drop", F.col("base_r2") - F.col("r2")).groupBy("feature").agg(
        F.avg("drop").alias("mean_drop"), F.stddev_pop("drop").alias("std_drop")
    )
    w = Window.orderBy(F.col("mean_drop").desc(), F.col("feature"))
    return drops.select(
        "feature", "mean_drop", "std_drop", (F.col("mean_drop") - 2 * F.col("std_drop") > 0).alias("significant"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


FEATURE_SETS = (
    ("property_type",),
    ("property_type", "built_form"),
    ("property_type", "built_form", "walls_energy_eff"),
    ("property_type", "built_form", "walls_energy_eff", "mainheat_energy_eff"),
)


def compare_feature_sets(spark: SparkSession, source: str, seed: int = SEED) -> DataFrame:
    """Four nested one-hot linear models of consumption on one split: train and test fit.

    All four are fitted in one aggregate pass: rows are repeated per set,
    factors outside a set collapse to one constant level, and each set is
    a key of the per-key least-squares fit.
    """
    factors = list(FEATURE_SETS[-1])
    certs = certificates(spark, source).filter(F.col(TARGET).isNotNull())
    certs = certs.filter(~F.col("built_form").eqNullSafe(F.lit("NO DATA!")))
    for c in ("walls_energy_eff", "mainheat_energy_eff"):
        certs = certs.filter(~F.col(c).eqNullSafe(F.lit("N/A")))
    rows = certs.na.drop(subset=factors).select("lmk_key", TARGET, *factors).withColumn(
        "split", F.when(hash_uniform(seed, "lmk_key") < F.lit(TEST_SHARE), F.lit("test")).otherwise(F.lit("train"))
    ).cache()
    train = rows.filter(F.col("split") == "train")
    levels = {}
    for c in factors:
        found = sorted(r[0] for r in train.select(c).distinct().collect())
        levels[c] = found
    blocks = [(f"{c}__i", len(levels[c]) + 1) for c in factors]
    codes = {
        f"{c}__i": F.coalesce(
            F.try_element_at(F.create_map(*[x for i, v in enumerate(levels[c]) for x in (F.lit(v), F.lit(i))]), F.col(c)),
            F.lit(len(levels[c])),
        )
        for c in factors
    }
    sets = F.explode(F.array(*[F.lit(i + 1) for i in range(len(FEATURE_SETS))])).alias("feature_set")
    expanded = rows.withColumns(codes).select("lmk_key", TARGET, "split", *codes.keys(), sets)
    active = {
        f"{c}__i": F.when(F.array_contains(F.array(*[F.lit(i + 1) for i, s in enumerate(FEATURE_SETS) if c in s]),
                                           F.col("feature_set")), F.col(f"{c}__i")).otherwise(F.lit(0))
        for c in factors
    }
    expanded = expanded.withColumns(active).cache()
    sums = cell_sums(expanded.filter(F.col("split") == "train"), ["feature_set"], [], blocks, TARGET)
    coefs = fit_cells(sums, ["feature_set"], [], blocks, absent_as_mean=False)
    # An unseen test level gets the extra, never-fitted slot, whose coefficient is 0.
    scored = expanded.join(F.broadcast(coefs.drop("n")), "feature_set").withColumn(
        "prediction", cell_prediction([], blocks)
    )
    fits = fit_metrics(scored, ["feature_set", "split"], TARGET, "prediction")
    wide = fits.groupBy("feature_set").pivot("split", ["train", "test"]).agg(
        F.first("n").alias("n"), F.first("r2").alias("r2"), F.first("rss").alias("rss")
    )
    names = spark.createDataFrame([(i + 1, ", ".join(s)) for i, s in enumerate(FEATURE_SETS)], "feature_set int, features string")
    return wide.join(names, "feature_set").select(
        F.col("feature_set").cast("int").alias("feature_set"), "features", F.col("train_n").alias("n_train"),
        F.col("test_n").alias("n_test"), F.col("train_r2").alias("train_r2"), F.col("test_r2").alias("test_r2"),
        F.col("train_rss").alias("train_rss"), F.col("test_rss").alias("test_rss"),
        F.sqrt(F.col("test_rss") / F.col("test_n")).alias("test_rmse"),
    )


def _selection(spark: SparkSession, source: str, target: str | None):
    rows = model_rows(spark, source).cache()
    test = rows.filter(F.col("split") == "test")
    scores = {}
    for kind in ("linear", "forest"):
        model = fitted(kind, "train", rows)
        scores[kind] = error_metrics(_test_scores(model, test), [], TARGET, "prediction").first()["rmse"]
    winner = "linear" if scores["linear"] <= scores["forest"] else "forest"
    final = fitted(winner, "all", rows)
    target = target or output_dir(spark, "retrofit_model", source)
    final.write().overwrite().save(target)
    return rows, scores, winner, final


def retrofit_model_selection(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Pick the linear model or the forest by hold-out RMSE (tie: linear) and refit it on all rows."""
    rows, scores, winner, _ = _selection(spark, source, target)
    n_refit = rows.count()
    data = [(k, float(v), k == winner, int(n_refit)) for k, v in scores.items()]
    return spark.createDataFrame(data, "model string, test_rmse double, chosen boolean, n_refit bigint")


def retrofit_impact(spark: SparkSession, source: str, old: str = "Poor", new: str = "Very Good") -> DataFrame:
    """Modelled saving of each dwelling whose walls are rated ``old`` if they were rated ``new``."""
    rows, _, _, model = _selection(spark, source, None)
    poor = rows.filter(F.col("walls_energy_eff") == old)
    before = model.transform(poor).select("lmk_key", F.col("prediction").alias("predicted_before"))
    upgraded = poor.withColumn("walls_energy_eff", F.lit(new)).withColumn("walls_energy_eff_ord", ordinal(F.lit(new)))
    after = model.transform(upgraded).select("lmk_key", "built_form", TARGET, F.col("prediction").alias("predicted_after"))
    out = after.join(before, "lmk_key")
    return out.select(
        "lmk_key", "built_form", TARGET, "predicted_before", "predicted_after",
        (F.col(TARGET) - F.col("predicted_after")).alias("saving"),
        (F.col("predicted_before") - F.col("predicted_after")).alias("model_saving"),
    )


def retrofit_impact_by_built_form(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, sample deviation and median of modelled savings per built form and overall."""
    impact = retrofit_impact(spark, source).cache()
    per = group_stats(impact, ["built_form"], "saving")
    overall = group_stats(impact, [], "saving").withColumn("built_form", F.lit("ALL"))
    cols = ["built_form", "n", F.col("mean").alias("mean_saving"), F.col("std").alias("std_saving"),
            F.col("median").alias("median_saving")]
    return per.select(*cols).unionByName(overall.select(*cols))


def retrofit_vs_certificate(spark: SparkSession, source: str) -> DataFrame:
    """Each dwelling's modelled wall saving beside the certificate's current-minus-potential saving."""
    impact = retrofit_impact(spark, source)
    potential = certificates(spark, source).select("lmk_key", "energy_consumption_potential")
    joined = impact.join(potential, "lmk_key", "left")
    cert = F.col(TARGET) - F.col("energy_consumption_potential")
    return joined.select(
        "lmk_key", "saving", cert.alias("certificate_saving"), (F.col("saving") - cert).alias("difference")
    )


def retrofit_action_plan(
    spark: SparkSession, source: str, upgradable: tuple[str, ...] = ("Poor", "Average"), new: str = "Very Good",
) -> DataFrame:
    """Modelled saving of every single upgrade that is open to a dwelling, the lowest consumption afterwards first.

    An upgrade raises one of the four efficiency ratings from an ``upgradable`` level to ``new``; upgrades are not combined.
    Each dwelling is predicted once as it is, then repeated per open upgrade and predicted again, without a join.
    """
    rows, _, _, model = _selection(spark, source, None)
    before = model.transform(rows).select(*rows.columns, F.col("prediction").alias("predicted_before"))
    open_actions = F.array_compact(F.array(*[
        F.when(F.col(c).isin(*upgradable), F.struct(F.lit(c).alias("action"), F.col(c).alias("from_level"))) for c in ORDINAL
    ]))
    changed = before.select("*", F.inline(open_actions))
    chosen = {c: F.col("action") == c for c in ORDINAL}
    changed = changed.withColumns(
        {c: F.when(chosen[c], F.lit(new)).otherwise(F.col(c)) for c in ORDINAL}
        | {f"{c}_ord": F.when(chosen[c], ordinal(F.lit(new))).otherwise(F.col(f"{c}_ord")) for c in ORDINAL}
    )
    after = model.transform(changed).withColumnRenamed("prediction", "predicted_after")
    best_first = Window.partitionBy("lmk_key").orderBy("predicted_after", "action")
    return after.select(
        "lmk_key", "action", "from_level", "predicted_before", "predicted_after",
        (F.col(TARGET) - F.col("predicted_after")).alias("saving"),
        (F.col("predicted_before") - F.col("predicted_after")).alias("model_saving"),
        F.row_number().over(best_first).cast("int").alias("rank"),
    )
