"""Tests for language identification against a naive reference parser and on held-out documents."""

import random
import zlib
from math import exp, log2
from statistics import fmean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_preserves_columns, documents, generate_text
from tests.samples import create_df, read_table
from tieout.llm import language
from tieout.llm.language import (
    LanguageModel,
    count_phrases,
    fit_language_model,
    identify_languages,
    suffix_automaton,
)
from tieout.llm.queries import document_languages

SYLLABLES = {
    "aa": ["ka", "to", "mi"],
    "bb": ["sch", "ung", "ei"],
    "cc": ["да", "но", "ми"],
}
SCHEMA = "doc_id long, text string, lang string"


def reference_phrase_count(text: bytes, reference: bytes) -> int:
    num_phrases = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        num_phrases, text = num_phrases + 1, text[length:]
    return num_phrases


def make_labelled_rows() -> list[tuple]:
    rng = random.Random(0)
    return [
        (doc_id, generate_text(rng, 60, syllables), lang)
        for doc_id in range(8)
        for lang, syllables in SYLLABLES.items()
    ]


@settings(deadline=None)
@given(
    st.text("abé ", min_size=1, max_size=80),
    st.lists(st.text("abéz ", max_size=40), min_size=1, max_size=5),
)
def test_automaton_phrase_counts_match_naive_parser(reference, texts):
    texts = [*texts, texts[0] * 150]
    [counts] = count_phrases(pa.array(texts), [suffix_automaton(reference.encode())])
    assert counts.tolist() == [
        reference_phrase_count(text.encode(), reference.encode()) for text in texts
    ]


def test_long_text_fills_reference_and_matches_itself_as_one_phrase(spark):
    text = generate_text(random.Random(0), 12_000)
    assert fit_language_model(
        create_df(spark, [(1, text, "aa")], SCHEMA), reference_bytes=50_000
    ).lengths == [50_000]
    assert next(
        count_phrases(pa.array([text, text[7:]]), [suffix_automaton(text.encode())])
    ).tolist() == [1, 1]


def test_prediction_and_score_match_naive_computation(spark):
    rng = random.Random(2)
    references = [
        generate_text(rng, 100 * scale, syllables).encode()
        for scale, syllables in enumerate(SYLLABLES.values(), 1)
    ]
    model = LanguageModel(
        list(SYLLABLES),
        list(map(len, references)),
        list(map(suffix_automaton, references)),
    )
    weights = [log2(len(reference) + 1) for reference in references]
    expected = []
    for text in (
        generate_text(rng, num_words, [*SYLLABLES["aa"], *SYLLABLES["bb"][2:] * 3])
        for num_words in (1, 2, 5, 9, 30, 400)
    ):
        padded = f" {text} ".encode()
        bits = [
            reference_phrase_count(padded, reference) * weight
            for reference, weight in zip(references, weights)
        ]
        score = 1 / sum(
            exp((min(bits) - lang_bits) / fmean(weights)) for lang_bits in bits
        )
        expected.append(
            (
                text,
                model.languages[bits.index(min(bits))],
                score,
                min(bits) / len(padded),
            )
        )
    predictions_df = identify_languages(
        documents(spark, [(0, row[0]) for row in expected]), model
    )
    assert_same_rows(predictions_df.select("text", "language.*"), expected)


def test_edge_case_rows_get_expected_predictions(spark):
    rng = random.Random(1)
    mixed_language_text = (
        generate_text(rng, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 200_000, SYLLABLES["cc"])
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 34 😀": "und",
        "SCHUNG!": "bb",
        "zzz": "aa",
        mixed_language_text: "cc",
    }
    invalid_training_rows = [
        (None, None, "xx"),
        (None, "123", "xx"),
        (None, "zzz", None),
    ]
    model = fit_language_model(
        documents(spark, [*make_labelled_rows(), *invalid_training_rows], SCHEMA),
        reference_bytes=1000,
    )
    assert model.languages == ["aa", "bb", "cc"] and model.lengths == [1000] * 3

    docs = documents(spark, [(None, text, "xx") for text in expected] * 2, SCHEMA)
    predictions_df = identify_languages(docs, model)
    assert_preserves_columns(predictions_df, docs, "language")
    rows = predictions_df.select("text", "language.*").collect()
    assert (
        len(rows) == 2 * len(expected)
        and {row.text: row.lang for row in rows} == expected
    )
    scores = {row.text: row.score for row in rows}
    assert [scores[None], scores["zzz"], scores[mixed_language_text]] == pytest.approx(
        [0, 1 / 3, 1]
    )


def test_model_is_invariant_to_duplicates_and_row_order(spark):
    rows = make_labelled_rows()
    baseline_model, model_with_duplicates = (
        fit_language_model(create_df(spark, r, SCHEMA), sample_rows=4)
        for r in (rows, rows[::-1] + rows[:6] * 50)
    )
    assert all(
        (a == b).all()
        for a, b in zip(
            baseline_model.automata, model_with_duplicates.automata, strict=True
        )
    )


def test_predicts_undetermined_without_training_labels(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert identify_languages(empty_df, model).collect() == []
    assert identify_languages(
        documents(spark, [(1, "word")]), model
    ).first().language == ("und", 0.0, None)


def test_rejects_too_many_languages_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MOST_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(create_df(spark, make_labelled_rows(), SCHEMA))


def test_accuracy_on_held_out_documents(spark, exports):
    labels = {row["doc_id"]: row["lang"] for row in read_table(exports, "documents")}
    rows = document_languages(spark, exports).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)
