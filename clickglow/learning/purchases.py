"""Features, training and evaluation for purchase propensity models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, log1p, when

from clickglow.functions.numbers import is_positive
from clickglow.operators.catalog import with_catalog
from clickglow.operators.running import DecayedSumSpec, with_score_before
from clickglow.operators.scoring import (
    USER_PRODUCT_KEYS,
    RECEIPT_ORDER,
    filter_scorable,
    with_weight,
)
from clickglow.operators.shoppers import with_purchase_after
from clickglow.plans.timeline import Timeline
from clickglow.settings import Scoring

# Label horizon: a click is positive if the shopper buys the same product within this time.
HORIZON_MS = 600_000

LISTING_FEATURES = ("log_score", "log_price", "has_price")


def with_purchase_label(examples: DataFrame, events: DataFrame) -> DataFrame:
    """Add the label ``bought``: whether a purchase of the product followed within the horizon."""
    return with_purchase_after(examples, events, HORIZON_MS, strict=True)


def fit_event_weights(events: DataFrame, last_ms: int, scoring: Scoring) -> DataFrame:
    """Fit a ridge regression of ``bought`` on the log of each event type's decayed count.

    The executors aggregate the examples into the few sums that form the normal equations.
    Clicks whose horizon extends past ``last_ms`` are excluded because their label is unknown.
    """
    event_types = list(scoring.weights)
    # Clicks in the same millisecond count toward each other's features, so they collapse into
    # one weighted example.
    type_counts = [count_if(col("event_type") == name) for name in event_types]
    counts_per_ms = (
        filter_scorable(events)
        .groupBy(*USER_PRODUCT_KEYS, "received_ms")
        .agg(count("*"), *type_counts)
        .toDF(
            *USER_PRODUCT_KEYS,
            "received_ms",
            "examples",
            *(f"now_{i}" for i in range(len(event_types))),
        )
    )
    decay_specs = {
        f"before_{i}": DecayedSumSpec(f"now_{i}", scoring.half_life_ms)
        for i in range(len(event_types))
    }
    decayed_counts = with_score_before(
        counts_per_ms, decay_specs, ["received_ms"], like=filter_scorable(events)
    )
    labelled = with_purchase_label(decayed_counts, events)

    terms = [
        "1D",
        *(f"log1p(before_{i} + now_{i})" for i in range(len(event_types))),
        "double(bought)",
    ]
    examples = labelled.filter(col("received_ms") <= last_ms - HORIZON_MS).selectExpr(
        "examples", *(f"{term} AS x{i}" for i, term in enumerate(terms))
    )
    n_coeffs = len(terms) - 1
    index_pairs = np.ndindex(n_coeffs, n_coeffs + 1)
    sums = examples.selectExpr(
        *(f"coalesce(sum(examples * x{i} * x{j}), 0)" for i, j in index_pairs)
    )
    moments = np.reshape(sums.first(), (n_coeffs, n_coeffs + 1))
    coefficients = np.linalg.solve(
        moments[:, :n_coeffs] + np.eye(n_coeffs), moments[:, n_coeffs]
    )
    return events.sparkSession.createDataFrame(
        pa.table({"term": ["intercept", *event_types], "coefficient": coefficients})
    )


def build_click_examples(
    events: DataFrame, scoring: Scoring
) -> tuple[DataFrame, list[str]]:
    """Return one example per click, labelled with ``bought``, and the feature column names.

    The features are the one-hot event type and the decayed counts of the shopper's earlier clicks
    on the product, per type, with a short and a long half-life. To avoid leakage, no feature uses
    events received after the click.
    """
    type_indicators = {
        f"is_{i}": col("event_type").eqNullSafe(name).cast("double")
        for i, name in enumerate(scoring.weights)
    }
    decay_specs = {
        f"{name}_{timescale}": DecayedSumSpec(name, half_life_ms)
        for name in type_indicators
        for timescale, half_life_ms in (
            ("short", scoring.half_life_ms),
            ("long", HORIZON_MS),
        )
    }
    passthrough_cols = [*RECEIPT_ORDER, "is_cart", *type_indicators]
    flags = {**type_indicators, "is_cart": expr("event_type <=> 'cart'")}
    clicks = (
        filter_scorable(events)
        .withColumns(flags)
        .select(*USER_PRODUCT_KEYS, *passthrough_cols)
    )
    labelled = with_purchase_label(with_score_before(clicks, decay_specs), events)
    log_exprs = [f"log1p({name}) AS {name}" for name in decay_specs]
    return labelled.selectExpr(*passthrough_cols, "bought", *log_exprs), [
        *type_indicators,
        *decay_specs,
    ]


def with_listing_features(scored_products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's ``category`` and ``price``, and the ``LISTING_FEATURES`` columns."""
    price = col("price")
    return with_catalog(scored_products, catalog, "category", "price").withColumns(
        {
            "log_score": log1p("score"),
            "log_price": when(is_positive(price), log1p(price)).otherwise(0.0),
            "has_price": is_positive(price).cast("double"),
        }
    )


def build_listing_examples(
    events: DataFrame, catalog: DataFrame, scoring: Scoring
) -> DataFrame:
    """Return each click with ``bought`` and the features available for a product when streaming."""
    clicks = with_weight(filter_scorable(events), scoring).select(
        *USER_PRODUCT_KEYS, *RECEIPT_ORDER, "weight"
    )
    decay_specs = {"before": DecayedSumSpec("weight", scoring.half_life_ms)}
    labelled = with_purchase_label(
        with_score_before(clicks, decay_specs, forgetting=scoring), events
    )
    examples = with_listing_features(
        labelled.withColumn("score", expr("before + weight")), catalog
    )
    return examples.select("received_ms", "bought", *LISTING_FEATURES)


def fit_propensity(
    examples: DataFrame, feature_cols: Sequence[str], cutoff_ms: int
) -> PipelineModel:
    """Fit a logistic regression of ``bought``, using only data received before ``cutoff_ms``."""
    known_outcomes = examples.filter(col("received_ms") + HORIZON_MS < cutoff_ms)
    # One all-zero example per class acts as a prior, so the model fits even with no purchases.
    prior_examples = examples.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id", *("0D" for _ in feature_cols)
    )
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    training_data = known_outcomes.selectExpr(
        "int(bought) AS label", *feature_cols
    ).union(prior_examples)
    regression = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-4)
    return PipelineModel(
        [assembler, regression.fit(assembler.transform(training_data))]
    )


def with_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the probability of the positive class, as given by any Spark ML classifier."""
    positive_prob = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, positive_prob.alias("probability"))


def with_model_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the model's ``model_score``, falling back to its probability, then its prediction."""
    predictions = model.transform(df)
    score_cols = {
        "model_score": col("model_score"),
        "probability": vector_to_array(col("probability"))[1],
        "prediction": col("prediction"),
    }
    for name, score in score_cols.items():
        if name in predictions.columns:
            return predictions.select(
                *df.columns, score.cast("double").alias("model_score")
            )
    raise ValueError(f"the model gives none of the columns {list(score_cols)}")


def build_price_boost_model(price_weight: float) -> PipelineModel:
    """Build a model that adds ``price_weight * price`` to the score when the price is valid."""
    boost = f"IF(price >= 0 AND price < double('inf'), {price_weight!r}D * price, 0D)"
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, score + {boost} AS model_score FROM __THIS__"
            )
        ]
    )


def evaluate_propensity(predictions: DataFrame) -> DataFrame:
    """Return one row with ROC AUC, log loss and a baseline for each.

    The AUC baseline ranks by ``is_cart`` alone; the log loss baseline predicts the base rate.
    """
    label_counts = predictions.groupBy("probability").agg(
        count_if("bought").alias("positives"), expr("count_if(NOT bought) AS negatives")
    )
    by_probability = Timeline.of(label_counts, [], ["probability"], like=predictions)
    auc = by_probability.sum_before("lower", col("negatives")).result.selectExpr(
        "try_divide(sum(positives * (lower + negatives / 2)), 1D * sum(positives) * sum(negatives))"
    )
    return predictions.selectExpr(
        "avg(int(bought)) AS rate",
        "avg(IF(bought, int(is_cart), NULL)) - avg(IF(bought, NULL, int(is_cart))) AS cart_lift",
        "-avg(ln(greatest(IF(bought, probability, 1 - probability), 1e-15))) AS log_loss",
    ).select(
        auc.scalar().alias("auc"),
        expr("(1 + cart_lift) / 2 AS cart_rule_auc"),
        "log_loss",
        expr("-rate * ln(rate) - (1 - rate) * ln(1 - rate) AS constant_log_loss"),
    )
