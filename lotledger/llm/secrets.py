"""Secret scanning through a trigram index, in built-in expressions only.

Each rule's pattern becomes a Boolean query on trigrams. The index holds, per trigram and block of
64 document ids, a bit for each document that has it. Intersecting and uniting those postings gives
a rule's candidates, and its pattern runs on these alone. A rule that needs no particular trigram
runs on every document.
"""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    exists,
    explode,
    expr,
    get,
    getbit,
    greatest,
    length,
    lit,
    log2,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from lotledger.llm.tables import unique_column_name
from lotledger.llm.trigram_query import (
    MATCH_ALL,
    Query,
    build_trigram_query,
    trigrams_of,
)
from lotledger.session import materialize


class SecretRule(NamedTuple):
    """Leftmost non-overlapping matches of a Java ``pattern`` that never matches an empty string.

    The secret is the match's ``group``, which must close it. A match whose secret is shorter than
    ``min_length`` is dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The publicly documented shapes of some common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1, min_length=4),
)
RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_TYPE = (
    "array<struct<start:bigint,rule:int,end:bigint,secret_start:bigint,kind:string>>"
)
_CHUNK_BYTES = 4096


def _index_slot() -> Column:
    """A document's place in the index. Rows that share one also share their candidacies."""
    return coalesce(col("doc_id").cast("bigint"), xxhash64("text"))


def _split_into_windows(rows: DataFrame, width: int, step: int) -> DataFrame:
    """Cut ``bytes`` into windows, for as long as a trigram is left."""
    starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)), lit(step))
    placed = rows.withColumn("at", explode(starts))
    return placed.select("slot", substring("bytes", col("at"), width).alias("bytes"))


def build_trigram_index(
    documents: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """The postings (``trigram``, ``block``, ``bits``) of the lower-cased texts' ASCII trigrams.

    ``trigrams`` narrows the index to the ones that will be asked for. Without it the index serves
    any rules, and is worth storing.
    """
    # Offsets into bytes, unlike offsets into a string, take constant time.
    texts = documents.select(
        _index_slot().alias("slot"), lower("text").cast("binary").alias("bytes")
    )
    stretches = _split_into_windows(texts, width=_CHUNK_BYTES + 2, step=_CHUNK_BYTES)
    found = _split_into_windows(stretches, width=3, step=1).withColumn(
        "trigram", expr("string(bytes)")
    )
    trigram = col("trigram")
    wanted = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(*trigrams)
    )
    return (
        found.filter(wanted)
        .groupBy("trigram", shiftright("slot", 6).alias("block"))
        .agg(bit_or(expr("shiftleft(1L, int(slot & 63))")).alias("bits"))
    )


def _matching_bits(query: Query) -> Column:
    if query == MATCH_ALL:
        return lit(0).cast("bigint")
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    terms = map(_matching_bits, query.terms)
    if query.needs_all:
        return reduce(lambda left, right: left.bitwiseAND(right), terms)
    return reduce(lambda left, right: left.bitwiseOR(right), terms)


def _find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Per block that has any, the documents that each indexed query selects, as ``bits``."""
    postings = map_from_entries(collect_list(struct("trigram", "bits")))
    blocks = index.groupBy("block").agg(postings.alias("postings"))
    selected = blocks.select(
        "block", array(*map(_matching_bits, queries)).alias("bits")
    )
    return selected.filter(exists("bits", lambda bits: bits != 0))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``use`` refers to it."""
    return transform(array(value), use)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals or maxima of non-negative numbers, by doubling the reach in each step."""

    def double(totals: Column, step: Column) -> Column:
        reach = F.pow(2, step).cast("int")
        return transform(
            totals,
            lambda total, at: combine(total, zeroifnull(get(totals, at - reach))),
        )

    def scan(numbers: Column) -> Column:
        steps = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(steps, numbers, double)

    return _let(values, scan)


def _find_match_spans(rule: SecretRule, number: int) -> Column:
    """A rule's matches in ``text``. Their places follow from the lengths of matches and gaps."""
    pattern = lit(rule.pattern)
    matches = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def span(found: Column, end: Column) -> Column:
        start = end - length(found["match"])
        secret_start = end - length(found["secret"])
        located = struct(start, lit(number), end, secret_start, lit(rule.kind))
        return when(length(found["secret"]) >= rule.min_length, located)

    def locate(found: Column) -> Column:
        strides = transform(
            found, lambda one: length(one["gap"]) + length(one["match"])
        )
        return zip_with(
            found, _prefix_scan(strides, lambda left, right: left + right), span
        )

    return array_compact(_let(matches, locate)).cast(_SPANS_TYPE)


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    name: str = "spans",
) -> DataFrame:
    """Add as ``name`` the matches of all rules in ``text``, ordered by start and then by rule.

    A span has the ``start`` and exclusive ``end`` of the match and its ``secret_start``, in code
    points from 0, and its ``rule`` number and ``kind``. Spans of different rules may overlap.
    ``index`` is a stored ``trigram_index`` of these documents; otherwise one is built.

    Every row stays, repeated or without an id. A null or empty text has no spans, and a very long
    one is searched whole. An existing column of that name is replaced, and all others are kept. An
    empty table gives no rows.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    asked = sorted(set().union(*map(trigrams_of, queries)))
    if index is None:
        index = build_trigram_index(documents, asked)
    candidates = materialize(
        _find_candidates(index.filter(col("trigram").isin(*asked)), queries)
    )

    def spans(number: int) -> Column:
        matched = col("text").rlike(rules[number].pattern)
        if queries[number] != MATCH_ALL:
            bit = getbit(
                candidates["bits"][number], _index_slot().bitwiseAND(63).cast("int")
            )
            matched = bit.eqNullSafe(1) & matched
        none = array().cast(_SPANS_TYPE)
        return when(matched, _find_match_spans(rules[number], number)).otherwise(none)

    rows = documents.drop(name)
    found = sort_array(concat(*map(spans, range(len(rules)))))
    joined = rows.join(
        candidates, shiftright(_index_slot(), 6) == candidates["block"], "left"
    )
    return joined.select(rows["*"], found.alias(name))


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mark: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all rows and other columns stay as they are.

    Secrets that overlap or touch get one mark. A text without any, null included, is unchanged.
    """
    spans = unique_column_name(documents, "spans")
    secrets = sort_array(arrays_zip(f"{spans}.secret_start", f"{spans}.end"))
    parts = struct(
        split("text", "").alias("characters"),
        secrets["secret_start"].alias("starts"),
        _prefix_scan(secrets["end"], greatest).alias("covered"),
    )

    def rewrite(text: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            kept = F.slice(
                text["characters"], (start + 1).cast("int"), (end - start).cast("int")
            )
            return array_join(kept, "")

        def up_to(start: Column, at: Column) -> Column:
            covered = coalesce(get(text["covered"], at - 1), lit(0))
            return when((at == 0) | (start > covered), between(covered, start))

        tail = between(element_at(text["covered"], -1), size(text["characters"]))
        return concat_ws(mark, transform(text["starts"], up_to), tail)

    redacted = when(size(spans) > 0, _let(parts, rewrite)).otherwise(col("text"))
    return (
        scan_secrets(documents, rules, name=spans)
        .withColumn("text", redacted)
        .drop(spans)
    )
