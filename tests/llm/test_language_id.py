"""Test language identification on unseen texts and rejection of unknown languages."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from functools import cache

import numpy as np
import pytest

from lotledger.llm.jobs import language_predictions
from lotledger.llm.language_id import (
    LETTER_NGRAMS,
    fit_language_models,
    identify_languages,
    filter_identified,
)
from tests.llm import textbook
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_row_counts,
    generate_gibberish,
    generate_multilingual_rows,
    generate_text,
    create_test_df,
    with_invalid_utf8,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_language_models(
        create_test_df(spark, [*generate_multilingual_rows(300), *EDGE_CASE_ROWS])
    )


def test_job_is_accurate_on_held_out_documents(spark, sample, sample_documents):
    labels = {document["doc_id"]: document["lang"] for document in sample_documents}
    rows = collect_rows(language_predictions(spark, sample.folder))
    assert sorted(row["doc_id"] for row in rows) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    held_out_rows = [row for row in rows if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == labels[row["doc_id"]] for row in held_out_rows])
        > 0.98
    )
    assert np.mean([row["rejected"] for row in held_out_rows]) < 0.02


def test_unknown_languages_get_a_prediction_but_are_rejected(spark, fitted):
    rows = [
        (0, "zwxy qjfb pphg " * 30),
        (1, "слово " * 50),
        (2, generate_text(-1, 500_000, "vo")),
    ]
    predictions_df = identify_languages(
        with_invalid_utf8(create_test_df(spark, rows)), fitted
    )
    latin, cyrillic, known = predictions_df.orderBy("doc_id").collect()
    assert latin.rejected and cyrillic.rejected and latin.lang_pred in SYLLABLES
    assert (known.lang_pred, known.rejected, known.score) == (
        "vo",
        False,
        pytest.approx(1),
    )


def test_unlabelled_related_language_is_rejected(spark):
    # The three dialects are synthetic; each gives more weight to a different third of the syllables.
    def generate_dialect_text(seed):
        rng = random.Random(seed)
        weights = [6 if i // 3 == seed % 3 else 1 for i in range(10)]
        words = (
            rng.choices(SYLLABLES["ka"], weights, k=rng.randint(1, 4))
            for _ in range(120)
        )
        return " ".join(map("".join, words))

    rows = [
        (n, generate_dialect_text(n), ("north", "south", None)[n % 3])
        for n in range(600)
    ]
    documents_df = create_test_df(spark, rows)
    identified_df = filter_identified(documents_df, fit_language_models(documents_df))
    assert collect_row_counts(identified_df, "doc_id", "lang") == Counter(
        (n, lang) for n, _, lang in rows if lang
    )


def test_texts_without_letters_are_undetermined(spark, fitted):
    predictions_df = identify_languages(create_test_df(spark, EDGE_CASE_ROWS), fitted)
    assert predictions_df.count() == len(EDGE_CASE_ROWS)
    assert collect_row_counts(
        predictions_df.filter("lang_pred = 'und'"), "doc_id", "score", "rejected"
    ) == Counter((doc_id, 0.0, True) for doc_id in (9001, 9002, 9003, None, 9006))


def test_filter_sets_predicted_language_and_preserves_other_columns(spark, fitted):
    documents_df = create_test_df(
        spark, [(0, generate_text(-2, 50, "el"), "ka"), (1, None, "ka")]
    )
    identified_df = filter_identified(documents_df, fitted)
    assert identified_df.columns == documents_df.columns
    assert collect_row_counts(identified_df, "doc_id", "lang", "score", "reading") == {
        (0, "el", "extra", "extra"): 1
    }


def brute_force_language_id(rows, texts):
    """Train on the rows, then yield each text's language, score, cross-entropy and rejection flag."""
    models, held_out = {}, {}
    for lang in sorted({lang for *_, lang in rows}):
        hashed_texts = sorted(
            (zlib.crc32(text.encode()), text)
            for _, text, label in rows
            if label == lang
        )
        held_out[lang] = {
            text for text_hash, text in hashed_texts[1:] if text_hash % 8 == 0
        }
        train_texts = [text for _, text in hashed_texts if text not in held_out[lang]]
        models[lang] = textbook.train_reference_model(train_texts, LETTER_NGRAMS)

    @cache
    def rank_languages(text):
        return sorted((model(text), lang) for lang, model in models.items())

    def compute_score(text, inverse_temperature):
        bits = np.array([entropy for entropy, _ in rank_languages(text)])
        weight = (
            inverse_temperature
            * len(textbook.extract_ngrams(text, LETTER_NGRAMS)) ** 0.5
        )
        return 1 / np.exp(weight * (bits[0] - bits)).sum()

    def compute_squared_error(inverse_temperature):
        cases = (
            (text, rank_languages(text)[0][1] == lang)
            for lang in held_out
            for text in held_out[lang]
        )
        return sum(
            (compute_score(text, inverse_temperature) - is_correct) ** 2
            for text, is_correct in cases
        )

    def compute_entropy_percentile(model_lang, lang, percentile):
        return np.percentile(
            [round(models[model_lang](text), 3) for text in correct_texts[lang]],
            percentile,
        )

    correct_texts = {
        lang: [t for t in held_out[lang] if rank_languages(t)[0][1] == lang]
        for lang in held_out
    }
    calibrated_langs = [lang for lang in correct_texts if correct_texts[lang]]
    weighted_sums = dict.fromkeys(models, 0)
    for lang in calibrated_langs:
        median, upper = compute_entropy_percentile(lang, lang, [50, 99.5])
        gap = (
            min(
                compute_entropy_percentile(lang, other, 0.5)
                for other in calibrated_langs
                if other != lang
            )
            - upper
        )
        margin = upper - median + np.clip(gap / 2, 0, median / 2)
        weighted_sums[lang] = len(correct_texts[lang]) * np.array([median, margin])
    pooled = sum(weighted_sums.values()) / sum(map(len, correct_texts.values()))
    inverse_temperature = min(
        (2.0**power for power in range(-5, 2)), key=compute_squared_error
    )
    for text in texts:
        bits, lang = rank_languages(text)[0]
        median, margin = (weighted_sums[lang] + pooled) / (len(correct_texts[lang]) + 1)
        rejected = bits > median + margin * textbook.compute_length_tolerance(
            text, LETTER_NGRAMS
        )
        yield lang, pytest.approx(
            compute_score(text, inverse_temperature), 1e-5
        ), pytest.approx(bits), rejected


@pytest.mark.parametrize("max_ngrams", [100, LETTER_NGRAMS.max_ngrams])
def test_predictions_match_brute_force_at_any_shard_size(spark, max_ngrams):
    rows = [*generate_multilingual_rows(150), (150, "una sola riga qui", "it")]
    # Mix synthetic languages and random letters to produce ambiguous cases.
    texts = [
        f"{generate_text(-n, 20)} {generate_text(n, n, 'el')} {generate_gibberish(n, n % 4)}"
        for n in range(40)
    ]
    texts += [generate_text(-n, n, "vo") for n in range(1, 9)] + [
        "una riga",
        "a",
        "слово",
    ]
    models = fit_language_models(
        create_test_df(spark, rows), replace(LETTER_NGRAMS, max_ngrams=max_ngrams)
    )
    actual = identify_languages(
        create_test_df(spark, enumerate(texts)), models
    ).orderBy("doc_id")
    actual = actual.select("lang_pred", "score", "cross_entropy", "rejected").collect()
    assert list(map(tuple, actual)) == list(brute_force_language_id(rows, texts))
    assert {row.rejected for row in actual} == {True, False}


def test_singleton_label_does_not_affect_rejections(spark, fitted):
    unknown_rows = [
        (-n, generate_gibberish(n, 60, "абвгдежзиклмнопрстуфх")) for n in range(1, 21)
    ]
    documents_df = create_test_df(
        spark, [*unknown_rows, *generate_multilingual_rows(330)[270:]]
    )
    train_rows = [
        *generate_multilingual_rows(300),
        *EDGE_CASE_ROWS,
        (300, "una sola riga qui", "it"),
    ]
    for models in (fitted, fit_language_models(create_test_df(spark, train_rows))):
        rejected_df = identify_languages(documents_df, models).filter("rejected")
        assert collect_row_counts(rejected_df, "doc_id", "text") == Counter(
            unknown_rows
        )


def test_ties_are_broken_by_language_name(spark):
    documents_df = create_test_df(spark, [(0, "same", "b"), (1, "same", "a")])
    predictions_df = identify_languages(documents_df, fit_language_models(documents_df))
    assert collect_row_counts(predictions_df, "lang_pred", "score", "rejected") == {
        ("a", 0.5, False): 2
    }


def test_all_texts_are_undetermined_without_training_data(spark):
    empty_models = fit_language_models(create_test_df(spark, []))
    assert identify_languages(create_test_df(spark, []), empty_models).count() == 0
    assert collect_row_counts(
        identify_languages(create_test_df(spark, EDGE_CASE_ROWS), empty_models),
        "lang_pred",
    ) == {("und",): 11}
