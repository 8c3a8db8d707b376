"""Pipelines that predict late deliveries and days late.

Feature rows come from ``risk_features`` with the customer's remoteness attached. Every level of a
text feature counts as a feature; rows missing a used feature are dropped. Splits are by
order (``assign_split``), so items of one order never fall on both sides. Training and scoring run
on executors; only the models themselves (coefficients, trees) come back to the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.operators.facts import known_risk_features, stage_features_frame
from shipscope.operators.neighbors import neighbor_remoteness
from shipscope.plans.forest import Forest
from shipscope.plans.near_rows import near_rows
from shipscope.plans.sampling import assign_split, order_labels, oversample_copies, expand_copies, uniform_hash
from shipscope.session import ensure_checkpoint_dir, scratch_path
from shipscope.sources.extracts import through_extract
from shipscope.sources.tables import Tables

CORE = [
    "unique_seller_count",
    "delivery_time_buffer",
    "product_count",
    "estimate_length",
    "freight_value",
    "price",
    "distance",
    "same_state",
]


@dataclass(frozen=True)
class Preset:
    """A feature set and class-balance choice for the lateness classifier."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    weighted: bool = True
    oversample: bool = False
    smote: bool = False
    log: tuple[str, ...] = field(default=())


PRESETS = {
    "basic": Preset(
        ("freight_value", "product_weight_g", "price", "distance", "estimate_length"),
        ("route", "category"),
        weighted=False,
    ),
    "best": Preset(tuple(CORE) + ("freight_per_weight", "remoteness"), ("category",)),
    "numeric": Preset(tuple(CORE) + ("freight_per_weight", "same_city", "remoteness")),
    "maximal": Preset(
        tuple(CORE) + ("same_city", "total_order_weight", "freight_per_weight", "remoteness"),
        ("seller_state", "customer_state", "route", "category"),
        log=("price", "distance", "total_order_weight", "freight_per_weight", "freight_value", "remoteness"),
    ),
    "wide": Preset(
        tuple(CORE) + ("same_city", "product_weight_g", "remoteness"),
        ("seller_state", "customer_state", "route", "category"),
        log=("price", "distance", "product_weight_g", "freight_value", "remoteness"),
    ),
    "smote": Preset(
        tuple(CORE) + ("same_city", "product_weight_g", "remoteness"),
        ("seller_state", "customer_state", "route", "category"),
        weighted=False,
        smote=True,
    ),
    "destination": Preset(tuple(CORE) + ("product_weight_g", "same_city"), ("customer_state", "category"), weighted=False),
    "route_only": Preset(("estimate_length",), ("route", "seller_state", "customer_state"), weighted=False),
    "oversampled": Preset(tuple(CORE) + ("freight_per_weight", "remoteness"), ("category",), oversample=True),
}

WIDE_NUMERIC = tuple(CORE) + ("same_city", "product_weight_g", "remoteness")
WIDE_CATEGORICAL = ("seller_state", "customer_state", "route", "category")


_REMOTENESS: dict[tuple, DataFrame] = {}


def customer_remoteness(t: Tables, k: int = 20) -> DataFrame:
    """``neighbor_remoteness`` for the dataset, stored once for each state of the tables."""
    key = (*t.version("customers", "geolocation"), k)
    if key not in _REMOTENESS:
        ensure_checkpoint_dir(t.spark)
        _REMOTENESS[key] = neighbor_remoteness(t.spark, t.root, k).select("customer_id", "remoteness").checkpoint()
    return _REMOTENESS[key]


def model_rows(t: Tables, remoteness: DataFrame | None = None) -> DataFrame:
    """Item rows of the model input with remoteness and freight per unit of order weight."""
    rem = remoteness if remoteness is not None else customer_remoteness(t)
    rows = known_risk_features(t, rem.select("customer_id", "remoteness")).where(F.col("order_item_id").isNotNull())
    weight = F.col("total_order_weight")
    return rows.withColumn(
        "freight_per_weight", F.when(weight > 0, F.col("freight_value").cast("double") / weight)
    )


def prepare(rows: DataFrame, preset: Preset) -> tuple[DataFrame, list[str]]:
    """Cast numerics to double, apply log1p where asked, then drop rows missing a used feature. The
    log of a missing or non-positive value is 0, so those rows stay."""
    used = list(preset.numeric) + list(preset.categorical)
    out = rows
    for c in preset.numeric:
        col = F.col(c).cast("double")
        if c in preset.log:
            col = F.when(col > 0, F.log1p(col)).otherwise(F.lit(0.0))
        out = out.withColumn(c, col)
    for c in preset.categorical:  # encoded levels need a name, also the route between unknown states
        out = out.withColumn(c, F.when(F.col(c) == "", "(empty)").otherwise(F.col(c)))
    return out.na.drop(subset=used), used


def split_rows(t: Tables, preset: Preset, stratified: bool, seed: int = 42) -> DataFrame:
    """Prepared rows with their ``split`` and only the columns that fitting and scoring read, stored."""
    rows, used = prepare(model_rows(t), preset)
    split = assign_split(order_labels(t), 0.2, stratified, seed).select("order_id", "split")
    # Indexers, weights and bins each read the rows; a reliable checkpoint in the shared folder runs the
    # feature joins once and survives lost executors.
    ensure_checkpoint_dir(t.spark)
    kept = dict.fromkeys(["order_id", "order_item_id", "late", "delay_time", "estimate_length", *used])
    return rows.select(*kept).join(split, "order_id").checkpoint()


def level_index(text: str) -> StringIndexer:
    """Numbers the levels of a text feature as ``<text>__idx``, in the order of their names."""
    return StringIndexer(inputCol=text, outputCol=f"{text}__idx", handleInvalid="keep", stringOrderType="alphabetAsc")


def feature_stages(numeric: tuple[str, ...], categorical: tuple[str, ...]) -> list:
    stages = []
    encoded = []
    for c in categorical:
        stages.append(level_index(c))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=False, handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages.append(VectorAssembler(inputCols=list(numeric) + encoded, outputCol="features", handleInvalid="error"))
    return stages


def with_class_weight(train: DataFrame, label: str = "late") -> DataFrame:
    """Attach n / (2 × class size) as ``class_weight`` (broadcast of a two-row table)."""
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    n = train.select(F.count(F.lit(1))).scalar()
    weights = per.select(label, (n / (F.lit(2) * F.col("__c"))).cast("double").alias("class_weight"))
    return train.join(F.broadcast(weights), label)


def fit_forest(train: DataFrame, preset: Preset, trees: int = 100, max_depth: int = 10, seed: int = 42) -> PipelineModel:
    """A random forest on prepared rows, their classes balanced as the preset says."""
    if preset.oversample:
        train = expand_copies(oversample_copies(train, seed=seed))
    if preset.smote:
        rows = train.select("order_id", "order_item_id", "late", *preset.numeric, *preset.categorical)
        added = smote_rows(rows, list(preset.numeric), text_cols=preset.categorical)
        train = rows.drop("order_id", "order_item_id").unionByName(added)
    if preset.oversample or preset.smote:
        ensure_checkpoint_dir(train.sparkSession)  # indexers, weights and bins each read the rows
        train = train.checkpoint()
    if preset.weighted:
        train = with_class_weight(train)
    weight = "class_weight" if preset.weighted else None
    forest = Forest(preset.numeric, preset.categorical, weight, trees, max_depth, seed)
    return Pipeline(stages=[*map(level_index, preset.categorical), forest]).fit(train)


@dataclass
class FittedClassifier:
    model: PipelineModel
    features: list[str]
    scored: DataFrame
    model_path: str | None
    vector_names: list[str]


_FITTED: dict[tuple, FittedClassifier] = {}


def fit_late_classifier(
    spark: SparkSession,
    path: str,
    preset: str = "best",
    trees: int = 100,
    max_depth: int = 10,
    seed: int = 42,
    model_path: str | None = None,
    scored_path: str | None = None,
    reuse: bool = True,
) -> FittedClassifier:
    """Train the random forest on the training orders and score the held-out items.

    The fitted pipeline is saved with its feature list under ``model_path`` and the scored rows
    written to ``scored_path`` (fresh folders under the checkpoint root by default). With ``reuse`` the
    evaluation queries share one fit for a preset, as long as the session and all files stay the same.
    """
    t = Tables.at(spark, path)
    key = (*t.version(), preset, trees, max_depth, seed)
    if reuse and key in _FITTED:
        return _FITTED[key]
    p = PRESETS[preset]
    used = [*p.numeric, *p.categorical]
    rows = split_rows(t, p, p.oversample, seed)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fit_forest(train, p, trees, max_depth, seed)
    model_path = model_path or scratch_path(spark, f"late-classifier-{preset}")
    model.write().save(model_path)
    spark.createDataFrame([(f,) for f in used], "feature string").coalesce(1).write.parquet(
        f"{model_path}/feature_list"
    )
    scored = score(model, test)
    scored = through_extract(spark, scored, scored_path, f"late-scored-{preset}")
    fitted = FittedClassifier(model, used, scored, model_path, model.stages[-1].names)
    _FITTED[key] = fitted
    return fitted


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Late probability and predicted class (p > 0.5) attached to the source rows."""
    out = model.transform(rows)
    p = F.col("probability")
    return out.select(
        "order_id",
        "order_item_id",
        F.col("late").cast("int").alias("late"),
        p.alias("probability_late"),
        F.when(p > 0.5, 1).otherwise(0).alias("predicted"),
        F.col("delay_time").cast("int").alias("delay_time"),
        F.col("estimate_length").cast("int").alias("estimate_length"),
    )


def late_classifier(spark: SparkSession, path: str, preset: str = "best") -> DataFrame:
    """Held-out items scored by the lateness forest: true label, late probability, prediction,
    days late and promised days."""
    return fit_late_classifier(spark, path, preset).scored


def feature_importance(spark: SparkSession, path: str, n: int = 20, preset: str = "best") -> DataFrame:
    """The ``n`` most important features of the fitted forest by impurity importance; a level of a
    text feature is named ``feature=level``."""
    fitted = fit_late_classifier(spark, path, preset)
    forest = fitted.model.stages[-1]
    pairs = sorted(zip(forest.names, forest.featureImportances.tolist()), key=lambda x: (-x[1], x[0]))[:n]
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


# ---------------------------------------------------------------------------------------------
# Regression of days late


def delay_regression(spark: SparkSession, path: str, model_path: str | None = None) -> DataFrame:
    """Least squares on days late with the wide features (one indicator per text level), trained
    on training orders; hold-out rows, MSE, RMSE, MAE and R² about the hold-out mean."""
    t = Tables.at(spark, path)
    p = Preset(WIDE_NUMERIC, WIDE_CATEGORICAL, weighted=False)
    rows, _ = prepare(model_rows(t), p)
    rows = rows.na.drop(subset=["delay_time"]).withColumn("delay_time", F.col("delay_time").cast("double"))
    split = assign_split(order_labels(t), 0.2, seed=42)
    ensure_checkpoint_dir(spark)  # each fitting pass reads the rows again
    rows = rows.join(split.select("order_id", "split"), "order_id").checkpoint()
    lr = LinearRegression(labelCol="delay_time", featuresCol="features", regParam=0.0, fitIntercept=True, solver="normal")
    model = Pipeline(stages=feature_stages(p.numeric, p.categorical) + [lr]).fit(rows.where(F.col("split") == "train"))
    model.write().save(model_path or scratch_path(spark, "delay-regression"))
    pred = model.transform(rows.where(F.col("split") == "test"))
    err = F.col("prediction") - F.col("delay_time")
    sums = pred.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("__sse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg("delay_time").alias("__mean"),
        F.var_pop("delay_time").alias("__var"),
    )
    # Total sum of squares about the hold-out mean is n × population variance.
    return sums.select(
        "rows",
        (F.col("__sse") / F.col("rows")).alias("mse"),
        F.sqrt(F.col("__sse") / F.col("rows")).alias("rmse"),
        "mae",
        (F.lit(1.0) - F.try_divide(F.col("__sse"), F.col("rows") * F.col("__var"))).alias("r2"),
    )


# ---------------------------------------------------------------------------------------------
# Logistic regression on stage days


LOGIT_FORMS = {
    "days": ["seller_days", "carrier_days", "freight_value", "distance", "product_weight_g", "price"],
    "flags": ["seller_over_4", "carrier_over_11", "freight_value", "distance", "product_weight_g", "price"],
}


def late_logit(spark: SparkSession, path: str) -> DataFrame:
    """Unpenalised binomial regression of late on stage days (or stage flags) plus freight,
    distance, weight and price: coefficient, standard error, z and two-sided p per term."""
    t = Tables.at(spark, path)
    from shipscope.operators.facts import handed_over_rows

    base = handed_over_rows(t).where(F.col("carrier_days").between(0, 51)).select(
        "late",
        F.col("seller_days").cast("double").alias("seller_days"),
        F.col("carrier_days").cast("double").alias("carrier_days"),
        (F.col("seller_days") > 4).cast("double").alias("seller_over_4"),
        (F.col("carrier_days") > 11).cast("double").alias("carrier_over_11"),
        F.col("freight_value").cast("double").alias("freight_value"),
        "distance",
        F.col("product_weight_g").cast("double").alias("product_weight_g"),
        F.col("price").cast("double").alias("price"),
    )
    ensure_checkpoint_dir(spark)  # each fitting pass reads the rows again
    base = base.checkpoint()
    out = []
    for form, cols in LOGIT_FORMS.items():
        data = base.na.drop(subset=cols + ["late"]).withColumn("late", F.col("late").cast("double"))
        data = VectorAssembler(inputCols=cols, outputCol="features").transform(data)
        glm = GeneralizedLinearRegression(
            family="binomial", link="logit", labelCol="late", featuresCol="features", regParam=0.0, maxIter=100
        ).fit(data)
        s = glm.summary
        coefs = [glm.intercept] + list(glm.coefficients)
        ses = list(s.coefficientStandardErrors)
        # The summary lists the intercept last.
        ses = [ses[-1]] + ses[:-1]
        for term, b, se in zip(["intercept"] + cols, coefs, ses):
            z = b / se if se else None
            pv = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
            out.append((form, term, float(b), float(se), None if z is None else float(z), None if pv is None else float(pv)))
    return spark.createDataFrame(out, "form string, term string, coefficient double, std_error double, z double, p_value double")


# ---------------------------------------------------------------------------------------------
# SMOTE-balanced classifier


def smote_rows(
    train: DataFrame,
    feature_cols: list[str],
    label: str = "late",
    k: int = 5,
    seed: int = 42,
    text_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Synthetic positives x + u × (neighbour - x) between positive rows and one of their k nearest
    positives, enough to bring the positives up to the negative count.

    Near rows are alike in standardised numbers and in the levels of ``text_cols`` (``near_rows``). A
    text feature takes the neighbour's level with the chance u, else that of x.
    """
    pos = train.where(F.col(label) == 1)
    n_neg = train.where(F.col(label) == 0).count()
    n_pos = pos.count()
    if n_pos == 0 or n_neg <= n_pos:
        return train.select(*feature_cols, *text_cols, F.lit(1).alias(label)).limit(0)
    stats = pos.agg(
        *[F.avg(c).alias(f"m_{c}") for c in feature_cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in feature_cols]
    ).first()
    scaled = [(F.col(c) - F.lit(stats[f"m_{c}"] or 0.0)) / F.lit(stats[f"s_{c}"] or 1.0) for c in feature_cols]
    ensure_checkpoint_dir(train.sparkSession)  # the search reads the rows several times
    rows = pos.select(F.xxhash64(F.lit(seed), "order_id", "order_item_id").alias("id"), *feature_cols, *text_cols).checkpoint()
    near = near_rows(
        rows.select(
            "id",
            F.array(*scaled).cast("array<double>").alias("numbers"),
            F.array(*(F.xxhash64(c) for c in text_cols)).cast("array<bigint>").alias("levels"),
        ),
        k,
        seed=seed,
    )
    copies = F.floor(F.lit((n_neg - n_pos) / n_pos) + uniform_hash(seed, "id")).cast("int")
    drawn = rows.select("id", copies.alias("copies")).where(F.col("copies") > 0)
    drawn = drawn.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).join(near, "id", "left")
    pick = F.pmod(F.xxhash64(F.lit(seed), "id", "copy"), F.greatest(F.size("near"), F.lit(1))).cast("int")
    # A row without any other like it is its own neighbour.
    drawn = drawn.select("id", "copy", F.coalesce(F.get("near", pick), "id").alias("other"))
    x, other = rows.alias("x"), rows.withColumnRenamed("id", "other").alias("y")
    u = uniform_hash(seed + 1, "id", "copy")
    return (
        drawn.join(x, "id")
        .join(other, "other")
        .select(
            *((F.col(f"x.{c}") + u * (F.col(f"y.{c}") - F.col(f"x.{c}"))).alias(c) for c in feature_cols),
            *(
                F.when(uniform_hash(seed + 2 + i, "id", "copy") < u, F.col(f"y.{c}")).otherwise(F.col(f"x.{c}")).alias(c)
                for i, c in enumerate(text_cols)
            ),
            F.lit(1).alias(label),
        )
    )


def smote_late_classifier(spark: SparkSession, path: str, trees: int = 100, max_depth: int = 10) -> DataFrame:
    """Lateness forest on the wide features, trained after adding SMOTE-style synthetic late rows to
    a stratified training split; held-out items scored as in ``late_classifier``. Numbers are
    interpolated; text features come from either of the two late rows that a synthetic one lies between."""
    t = Tables.at(spark, path)
    p = PRESETS["smote"]
    rows = split_rows(t, p, stratified=True)
    model = fit_forest(rows.where(F.col("split") == "train"), p, trees, max_depth)
    model.write().save(scratch_path(spark, "smote-classifier"))
    return score(model, rows.where(F.col("split") == "test"))
