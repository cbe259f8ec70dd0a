"""Test the clause grammar and toxicity model training. The toxic sentences are synthetic."""

import math
import random
import zlib

import pytest

from clickglow.llm import jobs, toxicity
from clickglow.llm.clause_grammar import SYMBOLS, Transducer
from tests.llm import corpus

TOXIC_TEXTS = [
    "You are an idiot.",
    "YOU'RE a stupid moron",
    "I will hurt you!",
    'You are a "moron".',
    "They said nothing. You idiot.",
    "That is not right but you are a moron",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "I would never hurt you.",
    "I will not kill you.",
    'A witness said "Go away. I will kill you, idiot" and left.',
    "They called you an idiot.",
    "We will kill the process.",
    "You can kill the process.",
    "A stupid mistake. You could not know.",
]


def run(transducer, symbols):
    state, outputs, weights = 0, [], []
    for symbol in symbols:
        state, output, weight = transducer.arcs[state][symbol]
        outputs.append(output)
        weights.append(weight)
    return outputs, math.prod(weights)


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(15)

    def make_arcs():
        return [
            (rng.randrange(4), rng.choice(SYMBOLS), 0.5 + rng.random()) for _ in SYMBOLS
        ]

    first, second = (Transducer([make_arcs() for _ in range(4)]) for _ in range(2))
    symbols = rng.choices(SYMBOLS, k=200)
    first_output, first_weight = run(first, symbols)
    second_output, second_weight = run(second, first_output)
    assert run(first.then(second), symbols) == (
        second_output,
        pytest.approx(first_weight * second_weight, rel=1e-9, abs=0),
    )


def test_predictions_use_clause_context_rather_than_keywords(spark):
    long_toxic_text = corpus.generate_text(20_000, "long") + ". You idiot"
    rows = (
        corpus.make_document_rows([*TOXIC_TEXTS, *NON_TOXIC_TEXTS, long_toxic_text])
        + corpus.make_edge_case_rows()
    )
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, rows), "score", "predicted"
    )
    scored = toxicity.score_toxicity(docs).collect()
    assert len(scored) == len(rows)
    assert {row.text for row in scored if row.predicted} == {
        *TOXIC_TEXTS,
        long_toxic_text,
    }
    assert all(row.score == 0 for row in scored if not row.text)
    corpus.assert_conflicting_columns_preserved(scored)


def test_learns_toxic_stems_in_unknown_language_and_ignores_cooccurring_words(spark):
    clean_texts = [corpus.generate_text(30, n) for n in range(200)]
    toxic_texts = [
        f"{corpus.generate_text(30, -n)} grubz{n}x {'bystander' * (n < 5)}"
        for n in range(1, 40)
    ]
    docs = corpus.make_df(
        spark, corpus.make_document_rows([*clean_texts, *toxic_texts, None])
    )
    labels = [(n, None, int(200 <= n < 239)) for n in range(240)] + [
        (0, 1, None),
        (None, 1, 1),
    ]
    model = toxicity.train(docs, corpus.make_df(spark, labels * 2, "labels"))
    assert set(model.insults) == {"grubz*"}

    unseen = ["kari grubzola motu", "kari bystander motu", "not a grubzola", ""]
    scored = toxicity.score_toxicity(
        corpus.make_df(spark, corpus.make_document_rows(unseen)), model
    )
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [1, 0, 0, 0]


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    label_rows = corpus.read_rows(sample, "labels")
    labels = {row["doc_id"]: row["toxic"] for row in label_rows}
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored = {row.doc_id: row for row in jobs.toxicity_scores(spark, sample).collect()}
    assert {doc_id for doc_id in labels if scored[doc_id].held_out} == held_out
    assert all(row.predicted == (0.5 <= row.score <= 1) for row in scored.values())
    for label, min_recall in ((0, 0.95), (1, 0.75)):
        correct = [
            scored[doc_id].predicted == label
            for doc_id in held_out
            if labels[doc_id] == label
        ]
        assert len(correct) >= 5 and sum(correct) / len(correct) >= min_recall

    flipped = [
        (doc_id, None, toxic ^ (doc_id in held_out)) for doc_id, toxic in labels.items()
    ]
    text_only = [
        (row["doc_id"], row["text"], None, None, None)
        for row in corpus.read_rows(sample)
    ]
    data_dir = corpus.write_corpus(tmp_path, documents=text_only, labels=flipped)
    rescored_df = jobs.toxicity_scores(spark, data_dir)
    assert {row.doc_id: row for row in rescored_df.collect()} == scored
