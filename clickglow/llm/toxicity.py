"""Toxicity scoring using the clause grammar and an insult lexicon learned from labels.

The grammar's function words default to English and can be overridden. The lexicon is seeded with a
few common insults. ``train`` adds words and stems, in any language, that predict toxic documents,
and calibrates the probability of toxicity against clause scores and text length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cache, cached_property, lru_cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    when,
    xxhash64,
)

from clickglow.llm import clause_grammar as grammar
from clickglow.llm.batches import map_texts
from clickglow.llm.clause_grammar import ClauseWeights, build_abuse_grammar
from clickglow.llm.columns import with_struct_fields
from clickglow.plans.workspace import materialize_as_parquet

# Tokens for each closed word class of the grammar, including quote marks and clause delimiters.
WORD_CLASSES = {
    grammar.HARM: "beat burn destroy hurt kill murder punch shoot stab strangle",
    grammar.INTENT: "going gonna i'll shall should we'll will",
    grammar.TARGET: "u ur you you're your yourself yourselves",
    grammar.NEGATION: "aren't don't isn't never no nobody not wasn't won't wouldn't",
    grammar.REPORTING: "called claimed quoted reported said says shouted told wrote yelled",
    grammar.QUOTE: '" “ ” « »',
    grammar.STOP: ". ! ? ; but",
}

# Seed lexicon of common English insults, available without training.
COMMON_INSULTS = "asshole bastard dumbass idiot imbecile jerk moron scumbag stupid"

_COMMON_INSULT_WEIGHT = 0.6
_HARM_WEIGHT = 0.9
_USUAL_WORDS = 300
_PRIOR_WEIGHTS = (-3.0, 4.0, 2.0, 0.0)
_PRIOR_STRENGTH = 0.25
_FITTING_STEPS = 1000
_STEM_LENGTHS = (6, 5, 4, 3)
_STEM_WILDCARD = "*"
_TOKEN = re.compile(r"""\w+(?:'\w+)?|[.!?;\n"“”«»]""")
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "predicted": pa.int32(), "n_clauses": pa.int64()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, grammar settings and calibration weights used to score toxicity.

    Attributes:
        insults: Maps each ``word`` or ``stem*`` to the probability that an occurrence of it is in
            a toxic document.
        calibration: Logistic regression weights for the intercept, the probability that any clause
            is abusive, ``log1p`` of the summed clause scores, and that probability times the log
            of the relative text length. If unset, the uncalibrated probability is the score.
        weights: Multipliers applied to the abuse score in each context.
        word_classes: Tokens for each closed word class of the grammar.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] | None = None
    weights: ClauseWeights = ClauseWeights()
    word_classes: Mapping[int, str] = field(default_factory=WORD_CLASSES.copy)


def train(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of ``labels`` (``doc_id``, ``toxic``), sampled by hash.

    Null labels are ignored, texts are deduplicated, and conflicting labels resolve to toxic.
    Returns the untrained model unless the sample contains both classes.
    """
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
        .dropna()
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    examples = materialize_as_parquet(
        docs.select("doc_id", "text")
        .join(
            broadcast(sampled_labels), "doc_id"
        )  # Broadcasts at most max_examples rows.
        .groupBy(xxhash64("text").alias("example"))
        .agg(F.max("toxic").alias("toxic"), first("text").alias("text"))
    )
    (toxic_rate,) = examples.selectExpr("avg(int(toxic))").first()
    if toxic_rate in (None, 0, 1):
        return ToxicityModel()

    insults = learn_insults(examples, toxic_rate)
    features_col = map_texts(
        "text", _Scorer(ToxicityModel(insults)).evidence, pa.list_(pa.float64())
    )
    features_df = examples.withColumn("evidence", features_col).drop("text")
    rows = features_df.orderBy("example").take(max_examples)
    features = np.array([row.evidence for row in rows])
    targets = np.array([row.toxic for row in rows])
    return ToxicityModel(insults, _fit_logistic_regression(features, targets))


def learn_insults(
    examples: DataFrame,
    toxic_rate: float,
    max_entries: int = 50_000,
    min_support: int = 4,
    min_precision: float = 0.65,
) -> dict[str, float]:
    """Learn a lexicon of toxic words and stems from ``examples`` (``example``, ``text``, ``toxic``).

    Each distinct word in a document counts as one occurrence of every entry that matches it. An
    entry needs ``min_support`` occurrences across at least two toxic documents, and a smoothed
    precision of at least ``min_precision``. Rare words that only co-occur with higher-support
    entries, such as the words of a widely copied toxic text, are excluded.

    Returns up to ``max_entries`` entries with the highest support, mapped to their precision.
    """
    entries = map_texts("text", _extract_lexicon_entries, pa.list_(pa.string()))
    entries_df = materialize_as_parquet(
        examples.select("example", "toxic", entries.alias("entries"))
    )
    occurrences = entries_df.select(
        "example", "toxic", explode("entries").alias("entry")
    )
    toxic_example_id = when(col("toxic"), col("example"))
    # Keep the threshold above the base rate, or common words would pass on mostly toxic data.
    precision_threshold = max(min_precision, (1 + toxic_rate) / 2)
    candidates = (
        occurrences.groupBy("entry")
        .agg(
            count_if("toxic").alias("support"),
            count("*").alias("n_uses"),
            (F.min(toxic_example_id) < F.max(toxic_example_id)).alias("recurs"),
        )
        .withColumn("precision", (col("support") + toxic_rate) / (col("n_uses") + 1))
        .filter(
            f"recurs AND support >= {min_support} AND precision >= {precision_threshold}"
        )
    )
    relative_support = col("support") / F.max("support").over(
        Window.partitionBy("example")
    )
    selected_rows = (
        entries_df.filter("toxic")
        .select("example", explode(array_distinct("entries")).alias("entry"))
        .join(candidates, "entry")
        .withColumn("standing", relative_support)
        .groupBy("entry", "support", "n_uses", "precision")
        .agg(
            expr("count_if(standing = 1) >= 2 OR avg(standing) >= 0.3").alias("needed")
        )
        .filter("needed")
        .orderBy(desc("support"), "entry")
        .take(max_entries)
    )
    # Drop a stem if at most half of the matches it adds over a more specific entry are toxic.
    stats_by_entry = {row.entry: row for row in selected_rows}
    overbroad_stems = {
        stem.entry
        for row in selected_rows
        for stem in filter(None, map(stats_by_entry.get, _broader_stems(row.entry)))
        if 2 * (stem.support - row.support) <= stem.n_uses - row.n_uses
    }
    return {
        row.entry: row.precision
        for row in selected_rows
        if row.entry not in overbroad_stems
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``n_clauses`` from each full ``text``, without a shuffle.

    ``score`` is the probability that the text is toxic, given its ``n_clauses`` matched clauses.
    ``predicted`` is 1 when the score is at least 0.5. Null and empty texts get the same score as
    any text with no matched clauses.
    """
    return with_struct_fields(
        docs, map_texts("text", _Scorer(model).verdicts, _PREDICTION_TYPE)
    )


class _Scorer:
    def __init__(self, model: ToxicityModel) -> None:
        self._grammar = build_abuse_grammar(model.weights)
        self._calibration = model.calibration
        insults = dict.fromkeys(COMMON_INSULTS.split(), _COMMON_INSULT_WEIGHT) | dict(
            model.insults
        )
        self._entries = {
            entry: (grammar.INSULT, weight) for entry, weight in insults.items()
        }
        self._entries["\n"] = (grammar.NEWLINE, 0.0)
        for symbol, words in model.word_classes.items():
            weight = _HARM_WEIGHT if symbol == grammar.HARM else 0.0
            self._entries |= dict.fromkeys(words.split(), (symbol, weight))

    def evidence(self, texts: pa.Array) -> list[list[float]]:
        return [self._read(text)[0] for text in texts.to_pylist()]

    def verdicts(self, texts: pa.Array) -> list[tuple]:
        feature_rows, n_clauses = zip(*map(self._read, texts.to_pylist()))
        features = np.array(feature_rows)
        scores = (
            _logistic(features @ self._calibration)
            if self._calibration
            else features[:, 1]
        )
        return [
            (score, int(score >= 0.5), n)
            for score, n in zip(scores.round(12), n_clauses)
        ]

    @cached_property
    def _class_of(self) -> Callable[[str], tuple[int, float]]:
        @lru_cache(maxsize=1 << 18)
        def classify_token(token: str) -> tuple[int, float]:
            matches = filter(
                None, map(self._entries.get, [token, *_broader_stems(token)])
            )
            return next(matches, (grammar.OTHER, 0.0))

        return classify_token

    def _read(self, text: str) -> tuple[list[float], int]:
        """Return the features for ``ToxicityModel.calibration`` and the matched clause count."""
        tagged_tokens = list(map(self._class_of, _tokenize(text + "\n")))
        can_match = any(map(itemgetter(1), tagged_tokens))
        clause_scores = (
            list(self._grammar.clause_scores(tagged_tokens)) if can_match else []
        )
        abuse_prob = 1.0 - math.prod(1 - score for score in clause_scores)
        log_length = math.log(len(tagged_tokens) / _USUAL_WORDS)
        return [
            1.0,
            abuse_prob,
            math.log1p(sum(clause_scores)),
            abuse_prob * log_length,
        ], len(clause_scores)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, regularized towards ``_PRIOR_WEIGHTS`` to handle small samples.

    Updates use a fixed bound on the Hessian, so they converge from any starting point, even on
    separable data.
    """
    prior = np.array(_PRIOR_WEIGHTS)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    weights = prior.copy()
    for _ in range(_FITTING_STEPS):
        residuals = targets - _logistic(features @ weights)
        weights += inv_hessian_bound @ (
            features.T @ residuals + _PRIOR_STRENGTH * (prior - weights)
        )
    return tuple(weights.tolist())


def _tokenize(text: str) -> list[str]:
    return _TOKEN.findall(text.lower().replace("’", "'"))


def _broader_stems(entry: str) -> list[str]:
    """Return the wildcard stems that are strictly more general than ``entry``, longest first."""
    max_length = len(entry) - 2 if entry.endswith(_STEM_WILDCARD) else len(entry)
    return [
        entry[:length] + _STEM_WILDCARD
        for length in _STEM_LENGTHS
        if length <= max_length
    ]


def _extract_lexicon_entries(texts: pa.Array) -> list[list[str]]:
    expand_token = cache(lambda token: [token, *_broader_stems(token)])
    vocabularies = (set(_tokenize(text)) for text in texts.to_pylist())
    return [
        list(chain.from_iterable(map(expand_token, tokens))) for tokens in vocabularies
    ]
