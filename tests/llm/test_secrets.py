"""Tests that the trigram index has no false negatives and spans are exact. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lotledger.llm.jobs import secret_scan
from lotledger.llm.secrets import (
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
    build_trigram_index,
)
from lotledger.llm.trigram_query import MATCH_ALL, Clause, build_trigram_query
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, create_test_df

PATTERNS = [
    *(rule.pattern for rule in RULES),
    *("ab(cd|e)?fg", "(abc|x)def", "(abc)+d", "ab{2,5}cd", "a(bc){4}d", "[ab]{3}c*def"),
    *(r"\bkey(?!x)=", "(?:abc.*|def)ghi", "é[aé]bcd", "abc|", "[^a]bcd", "(ab+)cde"),
]
FRAGMENTS = (
    *"token PassWord api_key apikey secret ſecret abc deadbeef0123 AKIA ZZZZ0000ZZZZ".split(),
    *("xoxb-", "https://me:", "ghp_", ": ", *"  =\"'@\n😀"),
)
GENERIC = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
SPECIFIC = tuple(
    (rule.kind, rule.pattern, rule.group, rule.min_length) for rule in RULES[3:]
)


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


def find_secret_spans(text, rules=GENERIC + SPECIFIC):
    return sorted(
        (match.start(), rule_index, match.end(), match.start(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]{16,}", Clause(True, ("aki", "kia"))),
        ("abc.*(def|ghi)", Clause(True, ("abc", Clause(False, ("def", "ghi"))))),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        (r"\p{L}abc", MATCH_ALL),
        ("[a[b]]cd", MATCH_ALL),
    ],
)
def test_queries_are_derived_from_patterns(pattern, query):
    assert build_trigram_query(pattern) == query


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=20, deadline=None)
@given(data=st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(re.compile(pattern, re.ASCII))),
    )


def test_spans_match_reference_scan_without_python_udfs(spark):
    rng = random.Random(0)
    rows = [
        (n - 300, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 60))))
        for n in range(600)
    ]
    rows += [*EDGE_CASE_ROWS, (9005, "secret: token : abcdefg"), (None, "token=abcdef")]
    rows += [(700, "é token=abcdef1" * 5000), (701, "x" * 4094 + "AKIA" + "Z" * 16)]
    scanned_df = scan_secrets(create_test_df(spark, rows)).select("doc_id", "spans")
    actual = Counter(
        (doc_id, *map(tuple, spans)) for doc_id, spans in scanned_df.collect()
    )
    assert actual == Counter((row[0], *find_secret_spans(row[1])) for row in rows)
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas", plan)


def test_prebuilt_index_supports_new_rules_and_selects_candidates(spark):
    documents = create_test_df(
        spark, [(0, "Pin 1234"), (1, "pin 5678"), (65, "épin 9")]
    )
    index_df = build_trigram_index(documents.filter("doc_id != 1"))
    assert collect_row_counts(index_df.filter("trigram = 'pin'"), "block", "bits") == {
        (0, 1): 1,
        (1, 2): 1,
    }
    rules = [SecretRule("pin", r"(?i)pin \d+"), SecretRule("digits", r"\d{4}")]
    scanned_df = scan_secrets(documents, rules, index_df)
    assert dict(scanned_df.select("doc_id", "spans.kind").collect()) == {
        0: ["pin", "digits"],
        1: ["digits"],
        65: ["pin"],
    }


def test_redacts_overlapping_secrets_and_preserves_other_text(spark):
    expected_by_input = {
        f'😀 token = "{"ab" * 15}" é': '😀 token = "[REDACTED]" é',
        f"{'0' * 24} and passwd:x{'f' * 30}yz": "[REDACTED] and passwd:[REDACTED]",
        "ftp://me:hunter2@host": "ftp://me:[REDACTED]@host",
        "token=short": "token=short",
        None: None,
    }
    documents = create_test_df(spark, enumerate(expected_by_input)).withColumnRenamed(
        "n", "spans"
    )
    redacted_df = redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    assert collect_row_counts(redacted_df, "doc_id", "text") == Counter(
        enumerate(expected_by_input.values())
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(create_test_df(spark, [])).collect() == []


def test_job_counts_and_hashes_generic_spans(spark, sample, sample_documents):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, _, kind in spans)

    def build_expected_row(document):
        generic_spans = find_secret_spans(document["text"], GENERIC)
        counts = [
            sum(span[1] == rule_index for span in generic_spans)
            for rule_index in range(3)
        ]
        digest = hashlib.sha256(format_spans(generic_spans).encode()).hexdigest()
        return (
            document["doc_id"],
            *counts,
            digest,
            format_spans(find_secret_spans(document["text"])),
        )

    assert collect_row_counts(secret_scan(spark, sample.folder), "*") == Counter(
        map(build_expected_row, sample_documents)
    )
