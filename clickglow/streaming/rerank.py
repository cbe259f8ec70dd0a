"""Model-based re-ranking of the products that the scorer tracks.

Re-ranking happens after the stateful step, on each batch of emitted lists. It therefore cannot
change the state, and a new model does not require a new checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode
from pyspark.sql.streaming import StreamingQuery

from clickglow.functions.decay import weakness
from clickglow.learning.purchases import with_listing_features, with_model_score
from clickglow.operators.changelog import UPDATE_ORDER, get_latest_lists
from clickglow.operators.ranking import explode_ranked_lists
from clickglow.plans.groups import ordered_list
from clickglow.settings import Scoring
from clickglow.sinks.tables import UpsertTable
from clickglow.streaming.recommender import max_catalog_bytes
from clickglow.streaming.runner import Runner
from clickglow.streaming.scorer import score_stream
from clickglow.streaming.shopper import ScorerOptions

# Takes rows of ``user_id``, ``product_id`` and ``score``, and adds ``model_score`` to each.
Reranker = Callable[[DataFrame], DataFrame]


def broadcast_if_small(products_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a reranker's product table if its measured size is small enough.

    Spark disables AQE for stateful queries. Relying on its size estimate, each batch may shuffle
    all tracked products by product, then shuffle the joined rows back by shopper.
    """
    (n_bytes,) = products_df.selectExpr("sum(octet_length(string(struct(*))))").first()
    can_broadcast = (n_bytes or 0) <= max_catalog_bytes(products_df.sparkSession)
    return broadcast(products_df) if can_broadcast else products_df


def model_reranker(model: PipelineModel | str, catalog: DataFrame) -> Reranker:
    """Build a reranker from a Spark ML pipeline, or from the path of a saved one.

    The pipeline may read ``score``, ``category``, ``price`` and ``purchases.LISTING_FEATURES``.
    Fails fast, before any click is consumed, if it is missing, unreadable or needs other columns.
    """
    pipeline = PipelineModel.load(model) if isinstance(model, str) else model
    listings_df = broadcast_if_small(catalog.select("product_id", "category", "price"))

    def rerank(candidates_df: DataFrame) -> DataFrame:
        return with_model_score(
            with_listing_features(candidates_df, listings_df), pipeline
        )

    rerank(catalog.selectExpr("product_id AS user_id", "product_id", "0D AS score"))
    return rerank


class RerankedLists:
    """A table of each shopper's latest list, ranked by model score."""

    def __init__(
        self, spark: SparkSession, path: str, reranker: Reranker, scoring: Scoring
    ) -> None:
        self._lists = UpsertTable(spark, path, ["user_id"], UPDATE_ORDER)
        self._reranker = reranker
        self._scoring = scoring

    def start(
        self, events: DataFrame, runner: Runner, options: ScorerOptions
    ) -> StreamingQuery:
        """Score a click stream and re-rank all tracked products, not only the top ten."""
        candidate_options = replace(options, list_size=self._scoring.max_tracked)
        lists_df = score_stream(events, self._scoring, candidate_options)
        return runner.for_each_batch(lists_df, self._write, "rerank")

    def read(self) -> DataFrame:
        """Return one row per shopper and rank, with the scorer's ``score`` and ``model_score``."""
        entries_df = self._lists.read().select("user_id", posexplode("entries"))
        return entries_df.selectExpr("user_id", "pos + 1 AS rank", "col.*")

    def _write(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = explode_ranked_lists(
            get_latest_lists(batch_df), "user_id", *UPDATE_ORDER, keep_empty=True
        )
        # An empty list is one row with a null product. It must be upserted to clear the old list.
        scored_df = self._reranker(candidates_df.fillna({"score": 0.0}))
        entry = expr(
            "IF(product_id IS NULL, NULL, struct(product_id, score, model_score))"
        )
        top_entries = F.slice(
            ordered_list(weakness(col("model_score")), entry), 1, self._scoring.top_n
        )
        lists_df = scored_df.groupBy("user_id", *UPDATE_ORDER).agg(
            top_entries.alias("entries")
        )
        self._lists.upsert(lists_df, batch_id)
