"""Jobs that run the corpus operators over a full table with production parameters.

Each job takes a Spark session and the corpus data directory, and returns one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from clickglow.llm import (
    bpe,
    language,
    mixing,
    quality,
    secret_scan,
    sharding,
    toxicity,
)
from clickglow.llm.columns import id_fold, word_count
from clickglow.llm.near_duplicates import group_near_duplicates
from clickglow.llm.tables import read_corpus_table
from clickglow.plans.workspace import materialize_as_parquet

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs calibrated for its language."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics = materialize_as_parquet(quality.add_quality_metrics(docs).drop("text"))
    cutoffs = quality.calibrate_cutoffs(
        metrics, read_corpus_table(spark, data_dir, "labels"), "lang"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = quality.apply_cutoffs(metrics, materialize_as_parquet(cutoffs), "lang")
    return evaluated.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def token_checksums(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return its token count and a digest of each result."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, bpe.load_vocabulary(tokenizer), packed=True).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_layout(spark: SparkSession, data_dir: str, n_shards: int = 8) -> DataFrame:
    """Assign documents to byte-balanced shards, clustered by language, source and size.

    Documents with identical text and metadata are adjacent. ``law`` names the balancing metric.
    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    doc_metadata = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        sharding.stored_size().alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
    )
    sharded = sharding.assign_shards(
        materialize_as_parquet(doc_metadata),
        ["lang", "source", "size"],
        n_shards,
        ties=["text_crc32", "doc_id"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end`` spans, without exposing their values.

    The counts and ``base_sha256`` cover the fixed patterns; ``spans`` adds entropy-based findings.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.85 on three-word shingles) and flag the one to keep."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, shingle_words=3, min_jaccard=0.85).drop(
        "text_key"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words sampled per document for a mix of 150% of the corpus, capped at two epochs."""
    mixed = mix_by_words(read_corpus_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A fifth of the ids are ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_fold(5).eqNullSafe(0)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "n_clauses"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of ids are ``held_out`` from the dictionaries."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = id_fold(4).eqNullSafe(2)
    dictionaries = language.build_dictionaries(docs.filter(~held_out))
    return language.identify_language(docs, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def mix_by_words(docs: DataFrame, mix: mixing.Mix = mixing.Mix()) -> DataFrame:
    """Run ``mixing.select_blocks`` with words as tokens and ``SOURCE_WEIGHTS`` as weights."""
    sized_docs = docs.withColumn("size", word_count())
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(sized_docs), SOURCE_WEIGHTS
    )
    return mixing.select_blocks(
        sized_docs, mixing.compute_source_targets(sources, mix), mix
    )
