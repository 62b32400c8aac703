"""Test Kneser-Ney models fitted with Spark against the recursive reference implementation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lotledger.llm import ngram_arrays
from lotledger.llm.kneser_ney import estimate_discounts, fit_ngram_models
from lotledger.llm.ngram_arrays import BIT_STEP
from lotledger.llm.ngrams import BEGIN, END, N_SYMBOLS, NgramSpec, Terms, ngram_windows
from tests.llm import textbook
from tests.llm.corpus import generate_multilingual_rows, generate_text, create_test_df

ROWS = generate_multilingual_rows(12, n_words=30)
TEXTS = [generate_text(70, 20, "vo"), "", "unseen ☃", ROWS[0][1], ROWS[0][1]]
TERM_SCHEMA = pa.schema(
    {"key": pa.int64(), "lang": pa.string(), "steps": pa.list_(pa.int64())}
)


def compute_bits_by_model(models, texts):
    batches = (
        pa.record_batch({"text": [t], "lang": pa.nulls(1, pa.string())}) for t in texts
    )
    bits_by_model = {}
    for scores, _ in models.read((batch, None) for batch in batches):
        for model in scores[0]["models"].as_py():
            bits_by_model.setdefault((model["lang"], model["fold"]), []).append(
                model["bits"]
            )
    return bits_by_model


def assert_bits_match_reference(models, rows):
    actual = compute_bits_by_model(models, TEXTS)
    assert list(actual) == [
        (lang, n) for lang in ("el", "ka", "vo") for n in range(models.n_folds)
    ]
    for model_key, bits in actual.items():
        train_texts = [
            t
            for _, t, lang in rows
            if (lang, zlib.crc32(t.encode()) % models.n_folds) == model_key
        ]
        assert bits == pytest.approx(
            list(map(textbook.train_reference_model(train_texts, models.spec), TEXTS))
        )
        assert bits[-1] == bits[-2]


def test_discounts_are_estimated_from_counts_of_counts(spark):
    cases = [
        ([100, 50, 20, 10], False),
        ([100, 50, 20, 10], True),
        ([0, 0, 0, 0], True),
    ]
    actual = (
        spark.range(1)
        .select(*(estimate_discounts(lit(n), modified) for n, modified in cases))
        .first()
    )
    assert np.allclose(actual, [[0.5, 0.5, 0.5], [0.5, 1.4, 2.0], [0.5, 1.0, 1.5]])


@settings(deadline=None)
@given(
    st.lists(st.text("ab é😀") | st.none(), min_size=1),
    st.integers(1, 4),
    st.integers(1, 9),
)
def test_ngrams_are_independent_of_window_size(texts, order, window_size):
    spec = NgramSpec(str, order, False)
    sentinels = {BEGIN: textbook.BEGIN, END: textbook.END}
    actual, lengths = [[] for _ in texts], 0
    for ngrams, n_predicted in ngram_windows(
        pa.array(texts, pa.string()), spec, window_size
    ):
        lengths += n_predicted
        for grams, indices in zip(actual, ngrams.uses):
            valid_grams = ngrams.grams[indices[ngrams.real[indices]]].tolist()
            grams += [
                tuple(sentinels.get(symbol) or chr(symbol) for symbol in gram)
                for gram in valid_grams
            ]
    assert actual == [textbook.extract_ngrams(text, spec) for text in texts]
    assert lengths.tolist() == list(map(len, actual))


@pytest.mark.parametrize(("order", "modified"), [(1, False), (3, False), (5, True)])
def test_cross_entropies_match_reference(spark, order, modified):
    documents_df = create_test_df(spark, [*ROWS, (99, "no language", None)])
    assert_bits_match_reference(
        fit_ngram_models(documents_df, NgramSpec(str, order, modified)), ROWS
    )


def test_sharded_fold_scores_match_reference(spark, monkeypatch):
    rows = generate_multilingual_rows(24, n_words=30)
    documents_df = create_test_df(spark, [*rows, (99, "in one fold only", "xx")])
    models = fit_ngram_models(
        documents_df, NgramSpec(str, 5, True, max_ngrams=240), n_folds=2
    )
    assert models.n_shards > 10
    assert_bits_match_reference(models, rows)
    monkeypatch.setattr(ngram_arrays, "_PUT_ASIDE", 20)
    assert_bits_match_reference(models, rows)


def test_sharded_model_respects_size_limit_and_probabilities_sum_to_one(spark):
    models = fit_ngram_models(
        create_test_df(spark, ROWS), NgramSpec(str, 3, True, max_ngrams=240)
    )
    shards = [
        models.terms.load(TERM_SCHEMA, shard=shard_id)
        for shard_id in range(models.n_shards)
    ]
    assert 0 < len(shards[0]) <= 240 and max(map(len, shards[1:])) < 300
    terms = pa.concat_tables(shards).to_pylist()
    steps = Counter(
        {term["key"]: term["steps"][0] for term in terms if term["lang"] == "ka"}
    )
    seen = sorted({END, *(ord(character) for row in ROWS for character in row[1])})
    for context in ("ka", "a ", "zz"):
        grams = np.array(
            [[*map(ord, context), symbol] for symbol in [*seen, 1]], np.uint32
        )
        keys, indices = Terms.of(grams)
        bits = (
            np.array([steps[key] for key in keys.tolist()])[indices].sum(axis=0)
            * BIT_STEP
        )
        *seen_probs, unseen_prob = np.exp2(-bits) / N_SYMBOLS
        assert sum(seen_probs) + unseen_prob * (N_SYMBOLS - len(seen)) == pytest.approx(
            1
        )


def test_supports_thousands_of_labels(spark):
    rows = [(n, generate_text(n, 3), f"label {n}") for n in range(2000)]
    spec = NgramSpec(str, 2, False)
    actual = compute_bits_by_model(
        fit_ngram_models(create_test_df(spark, rows), spec), TEXTS[:1]
    )
    assert len(actual) == 2000
    assert actual["label 7", 0] == pytest.approx(
        [textbook.train_reference_model([rows[7][1]], spec)(TEXTS[0])]
    )
