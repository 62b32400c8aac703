"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory. All stages
except the last preserve their input columns, regardless of name. Every stage processes full texts
of any length, accepts null ids, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnull, length, min_by, struct

from lotledger.llm.bpe import Vocabulary
from lotledger.llm.jaccard import find_near_duplicate_groups, text_key
from lotledger.llm.language_id import fit_language_models, filter_identified
from lotledger.llm.packing import pack_documents, with_checksums
from lotledger.llm.quality import assess_quality, quality_key
from lotledger.llm.secrets import redact_secrets
from lotledger.llm.tables import read_corpus
from lotledger.session import materialize, materialize_with_cleanup


def _filter_by_keys(
    docs: DataFrame, keys: DataFrame, row_key: Column, how: str
) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join against ``keys``."""
    keys_df = keys.select(struct("doc_id", "row_key").alias("listed"))
    return docs.join(keys_df, struct("doc_id", row_key) == keys_df["listed"], how)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language models on the document labels, drop rejected texts, and correct ``lang``.

    Texts that are null or contain no letters are dropped. Duplicate rows are kept. If no document
    has a label, the remaining rows are labelled ``und``.
    """
    return filter_identified(docs, fit_language_models(docs))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive, or outside their language's perplexity range.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return _filter_by_keys(
        docs, assess_quality(docs).filter("NOT kept"), quality_key(), "anti"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, preferring the lowest non-null id.

    Texts that are null or contain no words never match and are kept. Exact duplicates are reduced
    to one row.
    """
    duplicates_df = materialize(find_near_duplicate_groups(docs).filter("n_links > 0"))
    key = struct("doc_id", "row_key")
    canonical_key = min_by(key, struct(isnull("doc_id"), key))
    canonical_keys_df = (
        duplicates_df.groupBy("component")
        .agg(canonical_key.alias("first"))
        .select("first.*")
    )
    # Several rows can share the same id and text, so deduplicate after the join.
    canonical_df = _filter_by_keys(
        docs, materialize(canonical_keys_df), text_key(), "semi"
    ).dropDuplicates(["doc_id", "text"])
    return _filter_by_keys(docs, duplicates_df, text_key(), "anti").union(canonical_df)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if present.

    No rows are dropped. Null and empty texts are unchanged.
    """
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences, returning one row per segment with its ids.

    A null or empty text yields only the end token. Duplicate rows are each packed.
    """
    return with_checksums(pack_documents(docs, Vocabulary()))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact),
    ("packing", pack),
]


def _run_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    if not n_stages:
        return read_corpus(spark, sf_dir)
    _, stage = STAGES[n_stages - 1]
    return materialize_with_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, sf_dir, n_stages - 1), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory.

    Once a stage's output is written, its temporary tables and the previous output are deleted.
    """
    return _run_stages(spark, sf_dir, len(STAGES))
