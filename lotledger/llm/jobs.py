"""Each corpus operator applied to its whole landed table, with a result that is easy to audit."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from lotledger.llm.alignment import summarise_alignments
from lotledger.llm.bpe import TOKEN_ID, Vocabulary, decode_tokens, encode_texts
from lotledger.llm.chat import format_chats
from lotledger.llm.conversation_repair import audit_repairs, repair_conversations
from lotledger.llm.embedding_dedup import find_near_duplicate_vectors
from lotledger.llm.jaccard import JaccardJoinConfig, find_near_duplicate_groups
from lotledger.llm.language_id import fit_language_models, identify_languages
from lotledger.llm.lm_scoring import GruSettings, score_documents, train_language_model
from lotledger.llm.packing import HarmonicPackingConfig, pack_documents, with_checksums
from lotledger.llm.quality import assess_quality
from lotledger.llm.secrets import GENERIC_RULES, scan_secrets
from lotledger.llm.sharding import HilbertLayout, assign_shards
from lotledger.llm.tables import held_out, select_id_and_text, read_corpus
from lotledger.llm.token_spans import ByteLevelTokenizer, SentencePieceTokenizer
from lotledger.llm.warc import summarise_archived_pages, read_archives, write_archives
from lotledger.session import resolve_output_folder, materialize

# The landed pages do not say when they were fetched.
UNKNOWN_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def harmonic_packing(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str | None = None,
    max_slack: float = HarmonicPackingConfig.max_slack,
) -> DataFrame:
    """Where every piece of every document lies in the training sequences.

    A higher ``max_slack`` cuts fewer documents and pads more; at 1 only the overlong are cut.
    """
    documents = read_corpus(spark, input_dir)
    rule = HarmonicPackingConfig(max_slack=max_slack)
    pieces = pack_documents(documents, Vocabulary(tokenizer_file), rule=rule)
    return with_checksums(pieces).drop("token_ids")


def recurrent_lm_scores(
    spark: SparkSession,
    input_dir: str,
    width: int = GruSettings.width,
    predicted_words: int = GruSettings.predicted_words,
    rounds: int = GruSettings.rounds,
) -> DataFrame:
    """Train the recurrent model on four fifths of the documents, and score all of them."""
    documents = read_corpus(spark, input_dir)
    kept_back = held_out(5)
    settings = GruSettings(width=width, predicted_words=predicted_words, rounds=rounds)
    model = train_language_model(documents.filter(~kept_back), settings)
    return score_documents(documents, model).select(
        "doc_id",
        kept_back.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def jaccard_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the documents whose sets of four-word shingles are at least 85 percent alike."""
    groups = find_near_duplicate_groups(
        read_corpus(spark, input_dir), JaccardJoinConfig(width=4, percent=85)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document; its token count and digests of both results."""
    vocabulary = Vocabulary(tokenizer_file)
    decoded = decode_tokens(
        encode_texts(read_corpus(spark, input_dir), vocabulary), vocabulary
    )
    return decoded.select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Learn the languages from two thirds of the documents, and predict that of every one."""
    documents = read_corpus(spark, input_dir)
    kept_back = held_out(3)
    fitted = fit_language_models(documents.filter(~kept_back))
    return identify_languages(select_id_and_text(documents), fitted).select(
        "doc_id",
        kept_back.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def quality_assessments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every document's counts and perplexity, and whether it is worth keeping."""
    return assess_quality(read_corpus(spark, input_dir)).drop("row_key")


def formatted_chats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every conversation as ChatML, with its repairs and the spans to train on."""
    return format_chats(read_corpus(spark, input_dir, "conversations"))


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group the embeddings whose cosine is at least 0.95, and keep the first of each group."""
    return find_near_duplicate_vectors(read_corpus(spark, input_dir, "embeddings"))


def secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per document, counts and a digest of the generic rules' matches, and all matches as text."""

    def listed(spans: Column) -> Column:
        each = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(each, ",")

    def n_matches(kind: str) -> Column:
        matches = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matches).cast("bigint").alias(f"n_{kind}")

    generic = F.filter("spans", lambda span: span["rule"] < len(GENERIC_RULES))
    return scan_secrets(select_id_and_text(read_corpus(spark, input_dir))).select(
        "doc_id",
        *(n_matches(rule.kind) for rule in GENERIC_RULES),
        sha2(listed(generic), 256).alias("base_sha256"),
        listed(col("spans")).alias("spans"),
    )


def warc_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Archive every page under ``archives``, then read the files back and describe each record."""
    pages = read_corpus(spark, input_dir, "pages")
    archives = write_archives(
        pages, f"{resolve_output_folder(spark, output_dir)}/archives", captured_at
    )
    return summarise_archived_pages(read_archives(archives))


def token_alignments(
    spark: SparkSession,
    input_dir: str,
    tokenizer_file: str | None = None,
    piece_model_file: str | None = None,
) -> DataFrame:
    """Align every document's byte-level tokens with its SentencePiece ones; counts and a digest."""
    tokenizers = ByteLevelTokenizer(tokenizer_file), SentencePieceTokenizer(
        piece_model_file
    )
    return summarise_alignments(read_corpus(spark, input_dir), *tokenizers)


def hilbert_shards(
    spark: SparkSession, input_dir: str, n_shards: int = 16, equal_bytes: bool = False
) -> DataFrame:
    """Every document's shard and slot along a curve through language, source and size.

    ``law`` says what the shards have equally much of. They are cut afresh for each number of
    shards, so ``grown_shard``, which would foretell a row's shard among one more, is null.
    """
    text = coalesce(col("text").cast("binary"), lit(b""))
    described = read_corpus(spark, input_dir).select(
        "doc_id",
        (length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        "lang",
        "source",
    )
    layout = HilbertLayout(
        dimensions=("lang", "source", "size"),
        n_shards=n_shards,
        ties=("size", "text_crc32", "doc_id"),
        weight="size" if equal_bytes else None,
    )
    return assign_shards(materialize(described), layout).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes" if equal_bytes else "rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def conversation_audits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every conversation's faults, the cheapest edits that repair it, and the result's digest."""
    return audit_repairs(
        repair_conversations(read_corpus(spark, input_dir, "conversations"))
    )
