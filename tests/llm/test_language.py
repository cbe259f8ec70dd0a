"""Tests for language identification on synthetic languages and held-out documents."""

import zlib

import pytest

from clickglow.llm import jobs, language
from tests.llm import corpus


@pytest.fixture(scope="module")
def dictionaries(spark):
    langs = ["south"] * 30 + ["north"] * 20 + ["east"] * 10
    rows = [
        (n, corpus.generate_text(200, n, lang), lang, None, None)
        for n, lang in enumerate(langs)
    ]
    invalid_rows = [(90, None, "none", None, None), (91, "123", "digits", None, None)]
    return language.build_dictionaries(
        corpus.make_df(spark, rows + invalid_rows + rows[:1] * 9), 8, 40
    )


def identify_languages(spark, texts, dictionaries):
    docs = corpus.make_df(spark, corpus.make_document_rows(texts))
    return language.identify_language(docs, dictionaries).orderBy("doc_id").collect()


def test_dictionaries_are_bounded_and_ordered_by_language_frequency(dictionaries):
    assert list(dictionaries) == ["south", "north", "east"]
    assert all(
        5000 < len(content.decode()) <= 40 * 257 for content in dictionaries.values()
    )


def test_identifies_short_long_and_uppercase_texts(spark, dictionaries):
    cases = [
        (lang, n_words) for lang in corpus.SYLLABLES for n_words in (4, 100, 30_000)
    ]
    texts = [corpus.generate_text(n_words, "unseen", lang) for lang, n_words in cases]
    texts += [text.upper().replace(" ", "!! ") for text in texts]
    for row, (lang, _) in zip(
        identify_languages(spark, texts, dictionaries), cases * 2, strict=True
    ):
        assert (row.lang_pred, row.rejected) == (lang, False) and 0.9 < row.score <= 1


def test_prediction_uses_full_text(spark, dictionaries):
    text = (
        corpus.generate_text(3000, "start", "north")
        + " "
        + corpus.generate_text(9000, "rest", "south")
    )
    assert identify_languages(spark, [text], dictionaries)[0].lang_pred == "south"


def test_rejects_text_in_unknown_language(spark, dictionaries):
    unknown_text = " ".join(
        chr(0x4E00 + n * 37 % 3000) * (n % 3 + 1) for n in range(400)
    )
    for candidates in (dictionaries, {"north": dictionaries["north"]}):
        rejected, accepted = identify_languages(
            spark, [unknown_text, corpus.generate_text(50, 0)], candidates
        )
        assert (
            rejected.rejected
            and rejected.lang_pred in candidates
            and not accepted.rejected
        )


def test_handles_edge_case_rows(spark, dictionaries):
    docs = corpus.with_conflicting_columns(
        corpus.make_df(spark, corpus.make_edge_case_rows()), "score", "margin"
    )
    rows = language.identify_language(docs, dictionaries).collect()
    assert len(rows) == len(corpus.make_edge_case_rows())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in dictionaries and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, True)
    corpus.assert_conflicting_columns_preserved(rows)
    assert identify_languages(spark, ["some words"], {})[0].lang_pred == "und"


def test_held_out_accuracy_without_label_leakage(spark, sample, tmp_path):
    documents = corpus.read_rows(sample)
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in documents
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "leak" if row["doc_id"] in true_labels else row["lang"],
            None,
            None,
        )
        for row in documents
    ]
    data_dir = corpus.write_corpus(tmp_path, documents=masked_rows)
    held_out = jobs.language_predictions(spark, data_dir).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == set(true_labels)
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(true_labels)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(true_labels)
