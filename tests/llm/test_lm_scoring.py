"""Tests for GRU gradients and likelihoods, and for improvement over the unigram baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lotledger.llm.batches import Ragged, lengths_to_offsets
from lotledger.llm.gru import END_SYMBOL, Network, Weights
from lotledger.llm.jobs import recurrent_lm_scores
from lotledger.llm.lm_scoring import GruSettings, score_documents, train_language_model
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_multilingual_rows,
    generate_text,
    create_test_df,
    words,
)
from tests.support import assert_same_rows, collect_rows

CLASS_BOUNDS = np.array([0, 3, 7, 8])


@pytest.fixture
def network():
    weights = np.random.default_rng(1).normal(size=len(Weights(8, 3, 3).flat))
    return Network(CLASS_BOUNDS, 3, weights)


def reference_log_likelihood(network, symbols):
    """Compute a text's log-likelihood from the GRU equations, one symbol at a time."""

    def softmax(layer):
        exp_logits = np.exp(layer @ [*state, 1])
        return exp_logits / exp_logits.sum()

    w, state, total = network.weights, np.zeros(network.width), 0
    for previous, symbol in zip([END_SYMBOL, *symbols], symbols):
        input_proj = (w.input @ w.embedding[previous] + w.bias[:, 0]).reshape(3, -1)
        hidden_proj = (w.recurrent @ state).reshape(3, -1)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(network.class_bounds, symbol, "right") - 1
        start, end = network.class_bounds[class_id : class_id + 2]
        total += math.log(
            softmax(w.classes)[class_id] * softmax(w.members[start:end])[symbol - start]
        )
    return total


def compute_baseline_rows(train_texts, rows):
    counts = Counter(
        token for text in train_texts for token in [*words(text, lower=True), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in [*words(text, lower=True), None]]
        score = sum(math.log10((n + 0.5) / total) for n in token_counts)
        n_known = sum(map(bool, token_counts))
        yield dict(
            doc_id=doc_id, n_tokens=len(token_counts), n_known=n_known, base_score=score
        )


def test_backpropagation_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = (*rng.integers(8, size=(2, 6, 4)), rng.normal(size=(3, 4)))
    gradient = network.backpropagate(*window)[1].flat
    for i, derivative in enumerate(gradient):
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            network.weights.flat[i] += delta
            losses.append(network.backpropagate(*window)[0])
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(derivative, abs=1e-5)


@pytest.mark.parametrize("segment", [1, 3, 33, 4096])
def test_hidden_state_persists_across_windows_and_resets_between_texts(
    network, segment
):
    rng = np.random.default_rng(3)
    texts = [
        [*rng.integers(1, 8, size), END_SYMBOL] for size in (0, 31, 32, 200, 5, 0, 64)
    ]
    batch = Ragged(np.concatenate(texts), lengths_to_offsets(list(map(len, texts))))
    expected = [reference_log_likelihood(network, text) for text in texts]
    assert network.log_likelihoods(batch, segment) == pytest.approx(expected)


def test_job_has_exact_counts_and_beats_baseline_on_held_out_documents(
    spark, sample, sample_documents
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 1

    rows = [(document["doc_id"], document["text"]) for document in sample_documents]
    expected = list(
        compute_baseline_rows(
            [text for doc_id, text in rows if not is_held_out(doc_id)], rows
        )
    )
    scored = collect_rows(recurrent_lm_scores(spark, sample.folder))
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in scored], expected
    )
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in scored)
    train_token_counts = [row["n_tokens"] for row in scored if not row["held_out"]]
    assert scored[0]["train_tokens"] == sum(train_token_counts)
    assert (
        np.mean([row["score"] > row["base_score"] for row in scored if row["held_out"]])
        > 0.9
    )


def test_model_learns_word_order(spark):
    model = train_language_model(
        create_test_df(spark, [(n, "a b c d " * (20 + n)) for n in range(40)])
    )
    scored_df = score_documents(
        create_test_df(spark, [(0, "a b c d " * 10), (1, "d c b a " * 10)]), model
    )
    forward, backward = scored_df.orderBy("doc_id").collect()
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score / 3 > forward.base_score > backward.score


def test_edge_case_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_multilingual_rows(30),
        (50, generate_text(0, 20_000)),
        (51, "w" * 100_000),
    ]
    results = []
    for n_broadcast_words in (40, 100_000):
        settings = GruSettings(
            predicted_words=8, listed_words=n_broadcast_words, rounds=1
        )
        model = train_language_model(create_test_df(spark, rows[2:]), settings)
        results.append(
            collect_rows(score_documents(create_test_df(spark, rows), model))
        )
    assert_same_rows(*results)
    assert all(-math.inf < row.pop("score") < 0 for row in results[0])
    assert_same_rows(
        results[0], list(compute_baseline_rows([row[1] for row in rows[2:]], rows))
    )


def test_model_weights_are_independent_of_partition_count(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_multilingual_rows(90),
        (100, generate_text(0, 9000)),
    ]
    settings = GruSettings(rounds=2, shard_tokens=700, updates=8)
    expected, actual = (
        train_language_model(create_test_df(spark, rows, partitions=n), settings)
        for n in (1, 32)
    )
    assert np.array_equal(expected.weights, actual.weights)


def test_scores_match_token_by_token_reference(spark):
    long_word = "x" * 70
    rows = [
        *generate_multilingual_rows(12, n_words=40),
        (20, f"{long_word} " * 50),
        (21, "Unseen WORDS é"),
    ]
    settings = GruSettings(width=4, predicted_words=8, listed_words=40, rounds=2)
    model = train_language_model(create_test_df(spark, rows[1:-1]), settings)
    lexicon = model.lexicon.value
    network = Network(lexicon.class_bounds, model.width, model.weights.astype(float))
    counts = Counter(
        word for row in rows[1:-1] for word in [*words(row[1], lower=True), ""]
    )

    def get_symbol(word):
        return lexicon.symbols(pa.array([word.encode()]))[0]

    def probability_given_symbol(word):
        symbol_total = sum(
            n + 0.5 for other, n in counts.items() if symbols[other] == get_symbol(word)
        )
        return (counts[word] + 0.5) / (symbol_total + 0.5 * (get_symbol(word) >= 8))

    def score_text(text):
        tokens = [*words(text, lower=True), ""]
        conditional_log_prob = sum(
            math.log10(probability_given_symbol(token)) for token in tokens
        )
        return (
            reference_log_likelihood(network, list(map(get_symbol, tokens)))
            / math.log(10)
            + conditional_log_prob
        )

    symbols = {word: get_symbol(word) for word in counts}
    scored = (
        score_documents(create_test_df(spark, rows), model).orderBy("doc_id").collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [score_text(row[1]) for row in rows], 1e-4
    )
    assert symbols[long_word] < 8 and model.unlisted.count() > 100


def test_handles_empty_training_and_scoring_input(spark):
    model = train_language_model(create_test_df(spark, []))
    assert score_documents(create_test_df(spark, []), model).count() == 0
    scored_df = score_documents(create_test_df(spark, EDGE_CASE_ROWS), model)
    assert_same_rows(
        collect_rows(scored_df.drop("score")),
        list(compute_baseline_rows([], EDGE_CASE_ROWS)),
    )
