"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

``add_quality_metrics`` computes per-document metrics, ``calibrate_cutoffs`` selects cutoffs from a
labelled holdout set, and ``apply_cutoffs`` flags the documents to keep. All three are built from
DataFrame expressions.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). A candidate cutoff is certified
only if an exact binomial test rejects the null hypothesis that its false rejection rate is too
high. A rule's candidates are nested, so testing them from lenient to strict needs no
multiple-testing correction; a Bonferroni correction is applied across rules and strata.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    exp,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from clickglow.llm.columns import (
    WORD,
    let,
    null_safe_key,
    make_temp_column_names,
    whole_text,
    with_struct_fields,
    words,
)
from clickglow.plans.groups import join_summary, top_k

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_CANDIDATES_PER_RULE = 40


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects documents whose ``signal`` exceeds a calibrated cutoff.

    ``signal`` is a SQL expression over the columns added by ``add_quality_metrics``.
    """

    name: str
    signal: str
    strictest: float
    most_lenient: float

    def candidates(self) -> list[float]:
        """Return the grid of candidate cutoffs, which is fixed independently of the labels."""
        step = (self.most_lenient - self.strictest) / (_CANDIDATES_PER_RULE - 1)
        return [self.strictest + step * i for i in range(_CANDIDATES_PER_RULE)]


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05, 2.0),
    QualityRule("shouting", "try_divide(n_capitals, word_chars)", 0.2, 0.98),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 8.0, 47.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.88),
)


def add_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the quality rules, computed over the full ``text`` without a shuffle.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols`` counts the
    characters ``#*$%&|<>``, and ``n_capitals`` counts uppercase letters. ``n_lines`` counts lines
    containing a word, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words covered by a repeated 8-gram. ``base_failed`` flags documents with fewer than 20
    words or over 30% repeated words. Null or empty text gets zero for every count, and so fails.
    """

    def build_metrics_struct(text: Column, tokens: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(tokens),
            "word_chars": F.length(array_join(tokens, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in metrics.items())
        )

    def compute_metrics(text: Column) -> Column:
        word_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            words(text),
            lambda tokens: let(
                word_lines, lambda lines: build_metrics_struct(text, tokens, lines)
            ),
        )

    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    metrics_df = with_struct_fields(docs, let(whole_text(), compute_metrics))
    return metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a cutoff per stratum and rule from ``labels`` (``doc_id``, ``quality``: 1 is good).

    With probability ``confidence``, simultaneously across all strata, the combined cutoffs reject
    at most ``max_false_rejection`` of the good documents that pass the base rules. This assumes
    the labelled documents are a random sample. Every certified cutoff satisfies the bound, so the
    one that best separates bad from good documents is selected, with ties going to the most lenient.

    Returns ``stratum``, ``rule``, ``cutoff``, ``n_good``, ``false_rejections`` and ``p_value``.
    A rule is omitted for a stratum if there are too few labels to certify it, or if it does not
    reject bad documents at a higher rate than good ones. Null labels are ignored, duplicate rows
    count once, conflicting labels resolve to good, and null is treated as a separate stratum.
    """
    risk_per_rule = max_false_rejection / len(rules)
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    signals = array(*(expr(rule.signal).cast("double") for rule in rules))
    holdout = (
        metrics_df.filter("NOT base_failed")
        .select("doc_id", col(stratum).alias("stratum"), signals.alias("signals"))
        .join(doc_labels, "doc_id")
        .distinct()
    )
    n_tests = len(rules) * max(1, holdout.select("stratum").distinct().count())

    candidates = array(*(lit(rule.candidates()) for rule in rules))
    is_good = col("good")
    is_rejected = col("value") > col("cutoff")
    cutoff_stats = (
        holdout.select(
            "stratum", "good", posexplode("signals").alias("rule_no", "value")
        )
        .withColumn("cutoff", explode(candidates[col("rule_no")]))
        .groupBy("stratum", "rule_no", "cutoff")
        .agg(
            count_if(is_good).alias("n_good"),
            count_if(is_good & is_rejected).alias("false_rejections"),
            try_divide(count_if(~is_good & is_rejected), count_if(~is_good)).alias(
                "caught"
            ),
        )
    )
    certified_cutoffs = (
        cutoff_stats.withColumn(
            "gain", expr("caught - try_divide(false_rejections, n_good)")
        )
        .filter(f"gain > 0 AND false_rejections <= {risk_per_rule} * n_good")
        .withColumn(
            "p_value",
            binomial_cdf(col("false_rejections"), col("n_good"), risk_per_rule),
        )
        .filter(col("p_value") <= (1 - confidence) / n_tests)
    )
    rule_name = lit([rule.name for rule in rules])[col("rule_no")].alias("rule")
    best_cutoffs = top_k(
        certified_cutoffs, ["stratum", "rule_no"], [desc("gain"), desc("cutoff")], 1
    )
    return best_cutoffs.select(
        "stratum", rule_name, "cutoff", "n_good", "false_rejections", "p_value"
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum: str,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and ``failed_rules``, a comma-separated list of failed rule names.

    A document is kept if it passes the base rules and exceeds none of its stratum's cutoffs.
    Only the base rules apply to strata without cutoffs.
    """
    join_key, cutoffs_col = make_temp_column_names(metrics_df, "stratum", "limits")
    cutoffs_by_stratum = cutoffs.groupBy(null_safe_key("stratum").alias(join_key)).agg(
        map_from_entries(collect_list(struct("rule", "cutoff"))).alias(cutoffs_col)
    )
    failures = (
        when(expr(rule.signal) > try_element_at(cutoffs_col, lit(rule.name)), rule.name)
        for rule in rules
    )
    return (
        join_summary(
            metrics_df.withColumn(join_key, null_safe_key(stratum)),
            cutoffs_by_stratum,
            [join_key],
            "left",
        )
        .withColumn("failed_rules", concat_ws(",", *failures))
        .withColumn("kept", ~col("base_failed") & (col("failed_rules") == ""))
        .drop(join_key, cutoffs_col)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute the exact binomial CDF at ``successes``, summing in log space to avoid underflow.

    The result is at most ``d`` if and only if the Clopper-Pearson upper bound at level ``1 - d``
    is at most ``probability``.
    """
    log_odds = math.log(probability) - math.log1p(-probability)

    def add_term(acc: Column, count: Column) -> Column:
        log_pmf = acc.term + log((trials - count + 1) / count) + log_odds
        log_cdf = greatest(acc.total, log_pmf) + log1p(exp(-F.abs(acc.total - log_pmf)))
        return struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * math.log1p(-probability)
    counts = array_remove(sequence(lit(0), successes), 0)
    initial_state = struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    return aggregate(counts, initial_state, add_term, lambda acc: exp(acc.total))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams of length ``REPEAT_WINDOW``.

    N-grams are compared by 64-bit hash, and are only sorted if the text contains a duplicate.
    """

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(tokens[start + offset] for offset in range(REPEAT_WINDOW)))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)
            next_ngram = get(sorted_ngrams, i + 1)
            return (prev_ngram.key == ngram.key) | (next_ngram.key == ngram.key)

        return sort_array(F.filter(sorted_ngrams, is_duplicate).getField("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda key, i: struct(key.alias("key"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        )

    hashes = transform(sequence(lit(0), size(tokens) - REPEAT_WINDOW), hash_ngram)
    return coalesce(
        when(size(tokens) > REPEAT_WINDOW, let(hashes, count_from_hashes)), lit(0)
    )
