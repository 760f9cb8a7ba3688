"""Learned models beside the rule-based reports, trained with Spark ML.

Return propensity: which order lines come back. Lines are the current
version of each order line; a line is returned when a return row carries
its id. Features are smoothed historical return rates of the line's style,
size, brand and catalog category, computed from training lines only, and
its log price. A logistic regression is fitted on lines ordered before the
split day and scores the lines of the scoring window.

Demand: units a style sells over the next event days. Training examples are
(style, snapshot day) pairs on a weekly grid of past days, with the style's
order counts over trailing windows as features and its orders over the
following event days as the label; a Poisson GLM is fitted on them and
applied at the as-of day, next to the rule-based forecast.

Both trainings are distributed (aggregates and ML optimizers run as Spark
jobs); only the fitted coefficients live on the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stylepulse.functions import utrim
from stylepulse.operators.activity import catalog_styles
from stylepulse.params import Params
from stylepulse.plans.history import windowed_counts
from stylepulse.runtime import ensure_checkpoint_dir

# Pseudo-count of the smoothed rates: a group with few lines leans to the overall rate.
RATE_PRIOR_WEIGHT = 20.0
# Columns that lines with equal rates have in common.
LINE_KIND = ["style_key", "sku", "brand"]
PROPENSITY_FEATURES = ["style_rate", "size_rate", "brand_rate", "category_rate", "log_price"]


def _label_lines(lines: DataFrame, returns_raw: DataFrame) -> DataFrame:
    returned = returns_raw.where(F.col("order_line_id").isNotNull()).select("order_line_id").distinct()
    flagged = returned.withColumn("returned", F.lit(1.0))
    return lines.join(flagged, "order_line_id", "left").withColumn("returned", F.coalesce("returned", F.lit(0.0)))


def _smoothed_rate(counts: DataFrame, key: str, prior: Column, name: str) -> DataFrame:
    return counts.groupBy(key).agg(
        ((F.sum("returned") + prior * RATE_PRIOR_WEIGHT) / (F.sum("lines") + RATE_PRIOR_WEIGHT)).alias(name)
    )


def kind_counts(train: DataFrame) -> DataFrame:
    """Labelled lines and how many of them came back, per style, size and brand."""
    return train.groupBy(*LINE_KIND).agg(F.sum("returned").alias("returned"), F.count(F.lit(1)).alias("lines"))


def propensity_features(lines: DataFrame, catalog: DataFrame, learned: DataFrame) -> DataFrame:
    """Attach the rate features of the training lines counted in ``learned`` (see ``kind_counts``) to ``lines``.

    Lines of one style, size and brand share their rates. These are looked up once for each such kind,
    so that the lines themselves are shuffled for one join only.
    """
    prior = learned.agg(F.sum("returned") / F.sum("lines")).scalar()
    category = catalog.select("style_key", "category").where(F.col("category").isNotNull()).dropDuplicates(["style_key"])

    def keyed(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("brand_key", F.lower(utrim(F.col("brand"))))
            .join(category, "style_key", "left")
            .withColumn("category", F.coalesce("category", F.lit("")))
        )

    counts = keyed(learned)
    rated = keyed(lines.select(*LINE_KIND).distinct())
    for key, name in (("style_key", "style_rate"), ("sku", "size_rate"), ("brand_key", "brand_rate"), ("category", "category_rate")):
        rated = rated.join(_smoothed_rate(counts, key, prior, name), key, "left").withColumn(name, F.coalesce(name, prior))
    rated = rated.withColumnsRenamed({column: f"__{column}" for column in LINE_KIND})
    same_kind = [F.col(column).eqNullSafe(F.col(f"__{column}")) for column in LINE_KIND]
    out = lines.join(rated, same_kind).drop(*[f"__{column}" for column in LINE_KIND])
    return out.withColumn("log_price", F.log1p(F.greatest(F.col("net_gmv").cast("double"), F.lit(0.0))))


def fit_return_propensity(train_features: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="returned", maxIter=25, regParam=0.0)
    return Pipeline(stages=[assembler, model]).fit(train_features)


def return_propensity(
    lines: DataFrame,
    returns_raw: DataFrame,
    catalog: DataFrame,
    split_day: _dt.date,
    score_end: _dt.date,
    model_path: str | None = None,
) -> DataFrame:
    """``order_line_id`` and ``p_return`` for lines ordered in [split_day, score_end].

    ``lines`` are the current order lines (conformed), ``returns_raw`` the
    return export, ``catalog`` the conformed catalog. The model sees only
    lines ordered before ``split_day`` and their labels; scored lines
    contribute nothing to the features. The fitted model is saved to
    ``model_path`` when given.
    """
    # Every rate feature and the fit read these lines; a reliable checkpoint
    # (in the shared checkpoint folder) computes them once and cuts the lineage.
    ensure_checkpoint_dir(lines.sparkSession)
    used = lines.select("order_line_id", "order_date", "style_key", "sku", "brand", "net_gmv")
    labelled = _label_lines(used, returns_raw).checkpoint()
    train = labelled.where(F.col("order_date") < F.lit(split_day))
    scored = labelled.where(F.col("order_date").between(F.lit(split_day), F.lit(score_end))).drop("returned")
    learned = kind_counts(train).checkpoint()
    # The fit passes over its examples many times.
    examples = propensity_features(train, catalog, learned).select(*PROPENSITY_FEATURES, "returned").checkpoint()
    model = fit_return_propensity(examples)
    if model_path:
        model.write().overwrite().save(model_path)
    predictions = model.transform(propensity_features(scored, catalog, learned))
    return predictions.select("order_line_id", vector_to_array("probability")[1].alias("p_return"))


DEMAND_WINDOWS = {"last_7": (0, 6), "last_14": (0, 13), "last_30": (0, 29), "last_90": (0, 89)}
DEMAND_FEATURES = list(DEMAND_WINDOWS)


def demand_examples(sales: DataFrame, first: _dt.date, runs: int, step_days: int, event_days: int) -> DataFrame:
    """(style, day) training rows: trailing order counts and next-event orders."""
    windows = dict(DEMAND_WINDOWS, next_event=(-event_days, -1))
    counts = windowed_counts(sales, first, runs, step_days, windows)
    return counts.where(F.col("last_90") > 0).select(
        "style_key", "as_of", *[F.log1p(c).alias(c) for c in DEMAND_FEATURES],
        F.col("next_event").cast("double").alias("label"),
    )


def demand_forecast(
    sales: DataFrame, catalog: DataFrame, rule_forecast: DataFrame, params: Params, step_days: int = 7
) -> DataFrame:
    """Per catalog style selling in the last 90 days: the model's expected orders
    over the next event days at normal traffic (``model_units``) and scaled by
    the event's traffic multiplier (``model_event_units``), beside the
    rule-based forecast's net units and total required. It learns from every week
    of the history; counts enter as logarithms, so that twice the orders mean about
    twice the forecast."""
    event = params.event_days
    last_train = params.as_of - _dt.timedelta(days=event)
    earliest = sales.agg(F.min("order_date")).first()[0] or last_train
    runs = max(1, (last_train - earliest).days // step_days)
    first = last_train - _dt.timedelta(days=step_days * (runs - 1))
    ensure_checkpoint_dir(sales.sparkSession)
    # Most examples have few orders and are equal to many others; each different one is kept once, with their number.
    examples = demand_examples(sales, first, runs, step_days, event).groupBy(*DEMAND_FEATURES, "label")
    examples = examples.agg(F.count(F.lit(1)).cast("double").alias("examples")).checkpoint()
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="label", weightCol="examples", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[assembler, glm]).fit(examples)
    current = windowed_counts(sales, params.as_of, 1, step_days, DEMAND_WINDOWS).where(F.col("last_90") > 0)
    current = current.select("style_key", *[F.log1p(c).alias(c) for c in DEMAND_FEATURES])
    predicted = model.transform(current).select(
        "style_key",
        F.col("prediction").alias("model_units"),
        (F.col("prediction") * F.lit(float(params.traffic_multiplier))).alias("model_event_units"),
    )
    rule = rule_forecast.select(
        "style_id", F.col("net_forecast").alias("rule_net_forecast"), F.col("total_required").alias("rule_total_required")
    )
    return (
        catalog_styles(catalog)
        .join(predicted, "style_key")
        .join(rule, "style_id", "left")
        .select("style_id", "style_key", "model_units", "model_event_units", "rule_net_forecast", "rule_total_required")
    )
