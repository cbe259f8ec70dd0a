"""Corpus pipeline: language ID, near-deduplication, secret redaction, source mixing and BPE.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. ``run``
materializes each result as Parquet under ``spark.checkpoint.dir``, so losing an executor requires
recomputing at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from clickglow.llm import bpe, language, mixing
from clickglow.llm.columns import whole_text
from clickglow.llm.jobs import mix_by_words
from clickglow.llm.near_duplicates import drop_near_duplicates
from clickglow.llm.secret_scan import redact_secrets
from clickglow.llm.tables import read_corpus_table
from clickglow.plans.workspace import materialize_as_parquet

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Set ``lang`` to the predicted language and drop rejected documents.

    A text is rejected if it is null, contains no letters, or has no confident prediction.
    Dictionaries are built from the documents' own labels, so an unlabeled corpus yields no rows.
    """
    predictions = language.identify_language(docs, language.build_dictionaries(docs))
    return (
        predictions.filter("NOT rejected")
        .withColumn("lang", col("lang_pred"))
        .select(COLUMNS)
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Texts without words are kept, and identical rows are deduplicated.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, preserving all rows and null texts."""
    return redact_secrets(docs.select(COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so each source reaches its target share of words.

    Replicas keep their id. Documents without words are dropped, and null is a separate source.
    """
    return mixing.replicate_selected_docs(mix_by_words(docs.select(COLUMNS))).select(
        COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it decodes losslessly. Null text is treated as empty."""
    encoded = bpe.round_trip(docs.select(COLUMNS), bpe.load_vocabulary())
    lossless = (col("decoded") == whole_text()).alias("lossless")
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", lossless)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
