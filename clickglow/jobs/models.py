"""Jobs that train models on click events and evaluate them against simple baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickglow.functions.clock import MINUTE_MS
from clickglow.jobs.common import Output, read_catalog, read_clicks
from clickglow.learning import factors, purchases, segments
from clickglow.plans.workspace import materialize_as_parquet
from clickglow.settings import Scoring
from clickglow.sources.tables import read_table


def shopper_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster users into eight segments by category preference."""
    events = read_table(spark, data_dir, "shop_events")
    segmentation = segments.segment_shoppers(events, read_catalog(spark, data_dir))
    Output(spark, "shopper_segments", output).save("centres", segmentation.centres)
    return segmentation.shoppers


def learned_product_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train item embeddings on browsing history for use in re-ranking."""
    out = Output(spark, "product_vectors", output)
    events = read_table(spark, data_dir, "shop_events")
    embeddings = out.save("product_vectors", factors.product_embeddings(events))
    out.report_quality(
        factors.category_agreement(embeddings, read_catalog(spark, data_dir))
    )
    return embeddings


def learned_recs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    holdout_ms: int = 15 * MINUTE_MS,
    size: int = 32,
) -> DataFrame:
    """Recommend unseen products by collaborative filtering and evaluate on a temporal holdout."""
    out = Output(spark, "learned_recs", output)
    events, last_ms = read_clicks(spark, data_dir)
    is_training = col("received_ms") < last_ms - holdout_ms
    factorization = factors.factorize(events.filter(is_training), scoring, size)

    model = factors.Recommender.from_factors(factorization)
    model = model._replace(
        shoppers=out.save("shopper_factors", model.shoppers),
        products=out.save("product_factors", model.products),
    )
    recs = out.save("recommendations", model.recommend(scoring.top_n))

    popular_recs = factors.recommend_most_popular(factorization, scoring.top_n)
    holdout = events.filter(~is_training)
    baseline_hits = factors.count_hits(popular_recs, holdout).scalar()
    out.report_quality(
        factors.count_hits(recs, holdout).withColumn("popular_hits", baseline_hits)
    )
    return recs


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring: Scoring = Scoring(),
    holdout_ms: int = 25 * MINUTE_MS,
) -> DataFrame:
    """Predict for each holdout click whether the user buys that product within ten minutes."""
    out = Output(spark, "purchase_propensity", output)
    events, last_ms = read_clicks(spark, data_dir)
    examples, feature_cols = purchases.build_click_examples(events, scoring)
    labeled = materialize_as_parquet(
        examples.filter(col("received_ms") <= last_ms - purchases.HORIZON_MS)
    )

    model = purchases.fit_propensity(labeled, feature_cols, last_ms - holdout_ms)
    out.save_model(model)

    holdout = labeled.filter(col("received_ms") >= last_ms - holdout_ms)
    scored = purchases.with_probability(holdout, model).drop(*feature_cols)
    predictions = out.save("predictions", scored)
    out.report_quality(purchases.evaluate_propensity(predictions))
    return predictions.select("receipt_id", "bought", "probability")


def learned_event_weights(
    spark: SparkSession, data_dir: str, scoring: Scoring = Scoring()
) -> DataFrame:
    """Estimate how strongly each event type predicts a purchase, to validate configured weights."""
    return purchases.fit_event_weights(*read_clicks(spark, data_dir), scoring)
