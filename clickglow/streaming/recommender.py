"""The streaming recommender pipeline: read, parse, score, enrich and write to the serving store."""

from __future__ import annotations

from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    explode,
    from_json,
    inline,
    struct,
    to_json,
    transform,
)
from pyspark.sql.streaming import StreamingQuery

from clickglow.functions.decay import served_score
from clickglow.operators.changelog import UPDATE_ORDER
from clickglow.operators.messages import MESSAGE_ID, parse_messages, with_arrival_time
from clickglow.operators.ranking import (
    collect_lists,
    with_product_details,
    explode_ranked_lists,
)
from clickglow.session import conf_defaults, conf_overrides
from clickglow.settings import Scoring
from clickglow.sinks.tables import VersionedTable
from clickglow.sources.topic import Topic
from clickglow.streaming.runner import Runner
from clickglow.streaming.scorer import SCORER_STEP, score_stream
from clickglow.streaming.shopper import ScorerOptions

CATALOG_BYTES_SETTING = "spark.clickglow.maxBroadcastCatalogBytes"

# Each scorer input row is a whole bundle of clicks, so a row limit would not bound memory use.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 << 20)}

_RECS_TYPE = (
    "array<struct<product_id: string, title: string, price: double, score: double>>"
)


def max_catalog_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for product tables, in bytes."""
    return int(spark.conf.get(CATALOG_BYTES_SETTING, str(32 << 20)))


class ServingStore(Protocol):
    """A sink that applies changelog batches, such as ``KeyValueStore`` or ``TableStore``."""

    def write(self, updates: DataFrame, batch_id: int) -> None: ...


class CatalogEnricher:
    """Adds titles and prices to the scorer's lists, so they need not be stored in state.

    If the catalog's measured size is within the threshold, it is broadcast once and lists are
    enriched without a shuffle. A larger catalog is joined to the exploded entries of each batch.
    """

    def __init__(self, catalog: DataFrame) -> None:
        spark = catalog.sparkSession
        self._catalog = catalog.select("product_id", "title", "price")
        size_expr = (
            "sum(octet_length(product_id) + coalesce(octet_length(title), 0) + 16L)"
        )
        (n_bytes,) = self._catalog.selectExpr(size_expr).first()
        can_broadcast = (n_bytes or 0) <= max_catalog_bytes(spark)
        self._shared = (
            spark.sparkContext.broadcast(self._catalog.toArrow())
            if can_broadcast
            else None
        )

    @property
    def needs_join(self) -> bool:
        return self._shared is None

    def as_changelog(self, lists_df: DataFrame) -> DataFrame:
        """Convert a batch of lists to changelog rows with titles, prices and rounded scores."""
        if self.needs_join:
            entries_df = explode_ranked_lists(
                lists_df, "user_id", *UPDATE_ORDER, keep_empty=True
            )
            return collect_lists(
                with_product_details(entries_df, self._catalog),
                ["user_id", *UPDATE_ORDER],
            )
        broadcast_catalog = self._shared

        @arrow_udf(_RECS_TYPE)
        def build_recs(products: pa.Array, scores: pa.Array) -> pa.Array:
            product_ids = products.flatten()
            catalog = broadcast_catalog.value
            matches = catalog.take(pc.index_in(product_ids, catalog["product_id"]))
            detail_cols = [
                matches[name].combine_chunks() for name in ("title", "price")
            ]
            entries = pa.StructArray.from_arrays(
                [product_ids, *detail_cols, scores.flatten()],
                ["product_id", "title", "price", "score"],
            )
            offsets = pc.subtract(products.offsets, products.offsets[0])
            return pa.ListArray.from_arrays(offsets, entries)

        rounded_scores = transform("scores", served_score)
        return lists_df.select(
            "user_id",
            *UPDATE_ORDER,
            build_recs("products", rounded_scores).alias("recs"),
        )


def start_recommender(
    source: Topic,
    catalog: DataFrame,
    store: ServingStore,
    quarantine_path: str,
    runner: Runner,
    scoring: Scoring = Scoring(),
    options: ScorerOptions = ScorerOptions(),
    saved_state_df: DataFrame | None = None,
) -> StreamingQuery:
    """Keep every shopper's list up to date in ``store``, and quarantine messages with no shopper.

    The topic is read and parsed once. ``quarantine_path`` holds a ``VersionedTable`` tied to this
    checkpoint, and a batch writes to it only after its lists have been written to ``store``.
    """
    spark = catalog.sparkSession
    messages_df = with_arrival_time(parse_messages(source.read_stream(spark)))
    message_json = to_json(struct(*messages_df.columns))
    scored_df = score_stream(
        messages_df,
        scoring,
        options,
        MESSAGE_ID,
        saved_state_df,
        rejects_as=message_json,
    )
    enricher = CatalogEnricher(catalog)
    quarantine_table = VersionedTable(spark, quarantine_path)
    # Spark disables AQE for stateful queries, but the join needs it to handle skewed products.
    aqe_conf = {"spark.sql.adaptive.enabled": str(enricher.needs_join)}

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            with conf_overrides(batch_df.sparkSession, aqe_conf):
                store.write(
                    enricher.as_changelog(batch_df.filter("user_id IS NOT NULL")),
                    batch_id,
                )
            rejected_df = batch_df.select(explode("rejects").alias("text"))
            if batch_id == 0 or not rejected_df.coalesce(1).isEmpty():
                message = from_json("text", messages_df.schema)
                quarantine_table.append(
                    rejected_df.select(inline(array(message))), batch_id
                )
        finally:
            batch_df.unpersist()

    with conf_defaults(spark, _ARROW_BATCH_CONF):
        return runner.for_each_batch(scored_df, write_batch, SCORER_STEP)
