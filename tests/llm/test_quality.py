"""Tests that text metrics are exact and perplexity bands separate low-quality text from prose."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.jobs import quality_assessments
from lotledger.llm.quality import (
    QUALITY_COUNT_COLUMNS,
    TEXT_NGRAMS,
    EntropyBand,
    compute_text_metrics,
    assess_quality,
)
from tests.llm import textbook
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    generate_gibberish,
    generate_multilingual_rows,
    generate_text,
    create_test_df,
    with_invalid_utf8,
    words,
)
from tests.support import collect_rows

TEXTS = st.lists(
    st.sampled_from(["a ", "b ", "a b a b ", "A", "é", "\n", "\r", "\xa0", "#", "|"])
)


def counted(text):
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens),
    )


def brute_force_quality_filter(rows):
    """Yield each row's id, kept flag, perplexity, and lower and upper perplexity bounds."""

    def get_fold(text):
        return zlib.crc32((text or "").encode()) % 2

    def is_prose(text):
        n_words, _, n_symbols, *_, failed = counted(text)
        return not failed and 10 * n_symbols <= n_words

    train_texts = defaultdict(list)
    prose_entropies = defaultdict(dict)
    scores = []
    for _, text, lang in rows:
        if lang and is_prose(text):
            train_texts[lang, get_fold(text)].append(text)
    models = {
        key: textbook.train_reference_model(texts, TEXT_NGRAMS)
        for key, texts in train_texts.items()
    }
    for _, text, lang in rows:
        other_fold_keys = [key for key in models if key[1] != get_fold(text)]
        same_lang_keys = [key for key in other_fold_keys if key[0] == lang]
        entropy, key = min(
            (models[key](text), key) for key in same_lang_keys or other_fold_keys
        )
        scores.append((entropy, key))
        if is_prose(text):
            prose_entropies[key][tuple(textbook.extract_ngrams(text, TEXT_NGRAMS))] = (
                round(entropy, 3)
            )
    for (doc_id, text, _), (entropy, key) in zip(rows, scores):
        q1, median, q3 = np.percentile(
            list(prose_entropies[key].values()), [25, 50, 75]
        )
        tolerance = max(4 * (q3 - q1), median / 2) * textbook.compute_length_tolerance(
            text, TEXT_NGRAMS
        )
        kept = not counted(text)[-1] and abs(entropy - median) <= tolerance
        yield doc_id or 0, kept, *np.exp2(
            [entropy, median - tolerance, median + tolerance]
        )


@settings(deadline=None)
@given(
    st.lists(TEXTS.map("".join) | st.none(), min_size=1),
    st.sampled_from([2, 7, 1 << 21]),
)
def test_text_metrics_match_reference(texts, window_bytes):
    metrics = compute_text_metrics(pa.array(texts, pa.string()), window_bytes)
    actual = zip(*(metrics[name] for name in (*QUALITY_COUNT_COLUMNS, "base_failed")))
    assert list(actual) == list(map(counted, texts))


def test_job_has_exact_counts_and_agrees_with_unseen_labels(
    spark, sample, sample_documents
):
    rows = {
        row["doc_id"]: row
        for row in collect_rows(quality_assessments(spark, sample.folder))
    }
    for document in sample_documents:
        row = rows[document["doc_id"]]
        assert tuple(
            row[name] for name in (*QUALITY_COUNT_COLUMNS, "base_failed")
        ) == counted(document["text"])
        assert not (row["kept"] and row["base_failed"])
    kept_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{sample.folder}/labels.parquet").to_pylist():
        if not rows[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(rows[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.15


def test_rejects_unique_and_duplicated_gibberish(spark, sample_documents):
    rows = [(row["doc_id"], row["text"], row["lang"]) for row in sample_documents]
    gibberish_rows = [
        (-n, generate_gibberish(min(n, 101), 120), "en") for n in range(1, 201)
    ]
    assessments = assess_quality(create_test_df(spark, rows + gibberish_rows))
    assert collect_row_counts(assessments.filter("doc_id < 0"), "reason") == {
        ("high_perplexity",): 200
    }


def test_enforces_both_perplexity_bounds_and_assesses_edge_case_rows(spark):
    # The noisy text and numeric tables are synthetic.
    numeric_texts = (
        " ".join(f"{n:030}" for n in range(size)) for size in range(60, 68)
    )
    expected_reasons = {
        (1000, generate_text(-1, 80).replace(" ", "$$$ "), "ka"): "high_perplexity",
        **{(1001, text, "ka"): "low_perplexity" for text in numeric_texts},
        (1002, "ka mo " * 50, "ka"): "repetitive",
        (1003, generate_text(-2, 80, "vo"), None): None,
        (1004, generate_text(-3, 600_000), "ka"): None,
        (1005, generate_text(-5, 80, "el"), "stray label"): None,
    }
    duplicates = [(2000 + n, generate_text(-4, 80, "el"), "el") for n in range(50)]
    rows = [
        *generate_multilingual_rows(300),
        *duplicates,
        *EDGE_CASE_ROWS,
        *expected_reasons,
    ]
    expected_reasons |= dict.fromkeys(EDGE_CASE_ROWS, "too_short")
    assessments = assess_quality(create_test_df(spark, rows))
    assert collect_row_counts(assessments, "doc_id", "reason", "kept") == Counter(
        (row[0], expected_reasons.get(row), not expected_reasons.get(row))
        for row in rows
    )
    inferred_lang_df = assessments.filter("doc_id IN (1003, 1005)")
    assert collect_row_counts(inferred_lang_df, "doc_id", "model_lang") == {
        (1003, "vo"): 1,
        (1005, "el"): 1,
    }


@pytest.mark.parametrize("max_ngrams", [300, TEXT_NGRAMS.max_ngrams])
def test_assessments_match_brute_force_for_any_shard_size(spark, max_ngrams):
    # Add synthetic noise in amounts that put texts on both sides of the perplexity threshold.
    noisy_rows = [
        (1000 + n, f"{generate_text(-n, 80)} {generate_gibberish(n, 5 * n)}", "ka")
        for n in range(1, 16)
    ]
    rows = [
        *generate_multilingual_rows(150),
        *noisy_rows,
        (1100, generate_text(-2, 80, "vo"), None),
        *EDGE_CASE_ROWS,
    ]
    assessments = assess_quality(
        create_test_df(spark, rows), replace(TEXT_NGRAMS, max_ngrams=max_ngrams)
    )
    columns = ("doc_id", "kept", "perplexity", "min_perplexity", "max_perplexity")
    actual = sorted(assessments.fillna({"doc_id": 0}).select(*columns).collect())
    assert np.allclose(actual, sorted(brute_force_quality_filter(rows)), rtol=1e-6)
    assert {row.kept for row in actual if 1000 < row.doc_id < 1100} == {True, False}


def test_perplexity_bounds_are_inclusive(spark):
    seed_by_fold = {
        zlib.crc32(f"\ufffd{generate_text(n, 40)}".encode()) % 2: n for n in range(9)
    }
    df = with_invalid_utf8(
        create_test_df(
            spark, [(n, generate_text(n, 40), "ka") for n in seed_by_fold.values()]
        )
    )
    assessments = assess_quality(
        df, band=EntropyBand(spreads=0, below=0, above=0)
    ).collect()
    assert len(assessments) == 2
    assert all(
        row.kept and row.min_perplexity == row.max_perplexity > 1 for row in assessments
    )


def test_falls_back_to_text_metrics_without_model(spark):
    assert assess_quality(create_test_df(spark, [])).count() == 0
    assessments = assess_quality(
        create_test_df(spark, [(0, generate_text(0, 10)), (1, generate_text(1, 9))])
    )
    actual = collect_row_counts(assessments, "doc_id", "kept", "perplexity")
    assert actual == {(0, True, None): 1, (1, False, None): 1}
