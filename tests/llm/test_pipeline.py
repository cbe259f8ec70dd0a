"""Test each pipeline stage on injected bad records, and every job on an empty corpus."""

from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from clickglow.llm import fingerprints, jobs
from clickglow.plans.workspace import materialize_as_parquet
from tests.llm import corpus

# Fake credential, used only for testing.
CREDENTIAL = "password = hunter2hunter2"


def test_each_stage_takes_effect_and_preserves_clean_documents(spark):
    metadata = zip(range(90), cycle(corpus.SYLLABLES), cycle("abccc"))
    clean_rows = [
        (n, corpus.generate_text(120, n, lang), lang, source)
        for n, lang, source in metadata
    ]
    dirty_rows = [
        (100, None, "north", "a"),
        (101, "12 34 !!", "north", "a"),
        (102, "漢字 仮名 文書 言語", None, "a"),
        (103, *clean_rows[0][1:]),
        (
            104,
            clean_rows[1][1] + " " + corpus.generate_text(2, 0, "south"),
            "south",
            "b",
        ),
        clean_rows[2],
        (105, f"{corpus.generate_text(120, 105)} {CREDENTIAL} kari", None, "a"),
    ]
    docs = corpus.make_df(
        spark, [(*row, len(row[1] or "")) for row in clean_rows + dirty_rows]
    )
    docs = corpus.with_conflicting_columns(docs, "rejected", "size")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, "unused"))
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)
        assert name == "bpe" or docs.columns == corpus_pipeline.COLUMNS

    assert {row.doc_id for row in outputs["language_id"]} == {*range(90), 103, 104, 105}
    assert [row.doc_id for row in outputs["near_dedup"]] == [*range(90), 105]
    *unchanged, redacted = outputs["secret_scan"]
    assert [row[:4] for row in unchanged] == clean_rows
    assert redacted.text.endswith(" [REDACTED] kari")
    assert (redacted.lang, redacted.n_chars) == ("north", len(redacted.text))

    # The small sources are capped at two epochs; the large one fills the rest of the 150% budget.
    assert Counter(row.source for row in outputs["source_mix"]) == pytest.approx(
        {"a": 38, "b": 36, "c": 62.5}, abs=1
    )
    assert [row.doc_id for row in outputs["bpe"]] == [
        row.doc_id for row in outputs["source_mix"]
    ]
    assert all(
        row.lossless and row.n_tokens == len(row.token_ids) > 0
        for row in outputs["bpe"]
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.quality_verdicts,
        jobs.token_checksums,
        jobs.shard_layout,
        jobs.secret_report,
        jobs.near_duplicate_groups,
        jobs.source_mix,
        jobs.toxicity_scores,
        jobs.language_predictions,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert job(spark, corpus.write_corpus(tmp_path)).collect() == []


def test_empty_corpus_returns_no_fingerprints(spark):
    assert fingerprints.add_fingerprints(corpus.make_df(spark, [])).collect() == []
