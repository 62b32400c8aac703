"""Document log-likelihood scoring with a GRU language model trained on Spark.

The network predicts the most frequent words directly. Every other word is assigned to a class by
its last byte and gets a share of that class's probability proportional to its corpus frequency, so
the vocabulary is never truncated and grows with the corpus. Only a bounded subset is broadcast;
counts for rarer words are looked up with a join.

Training runs for one epoch, split into rounds. Texts are hashed to a round and a bounded-size
shard, and sorted by hash within the shard. In each round, all shards start from the same weights
and the results are averaged in fixed-point arithmetic. The model therefore depends only on the
input rows, not on file layout or partitioning.
"""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from lotledger.llm.batches import (
    SLICE_BYTES,
    Batches,
    Ragged,
    lengths_to_offsets,
    broadcast_model,
    batch_by_size,
    in_slices,
    split_words,
)
from lotledger.llm.gru import Network, Trainer, initial_weights
from lotledger.llm.tables import min_count_threshold, select_id_and_text, floor_log2
from lotledger.session import new_scratch_folder, get_shuffle_partitions, materialize
from lotledger.sources.folders import list_partition_numbers

SMOOTHING = 0.5
# The end-of-text token is represented as the empty word.
_END_TOKEN = pa.array([b""], pa.binary())
# Each broadcast word costs one slot, plus one more for every _PLACE_BYTES bytes of its length.
_PLACE_BYTES = 48
_TEXT_BYTES_PER_BATCH = 4 * SLICE_BYTES
_TOKENS_PER_BATCH = 2_000_000
# Longer training texts are split into chunks that are sharded independently.
_PIECE_TOKENS = 4096
_WEIGHT_STEP = 2.0**-48
_PARTIAL_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_shares double, "
    "unlisted array<binary>, log_symbols double"
)


@dataclass(frozen=True)
class GruSettings:
    """Model and training settings. ``listed_words`` caps the broadcast without affecting scores.

    In each of the ``rounds``, a shard of about ``shard_tokens`` tokens runs about ``updates``
    optimizer steps. The learning rate decays from ``rates[0]`` to ``rates[1]``.
    """

    width: int = 16
    predicted_words: int = 1024
    word_classes: int = 16
    ending_classes: int = 24
    window: int = 16
    rounds: int = 10
    shard_tokens: int = 500_000
    updates: int = 64
    rates: tuple[float, float] = (0.02, 0.003)
    listed_words: int = 400_000


def _tokenize(column: pa.Array) -> tuple[Ragged, pa.Array]:
    """Return each text's token indices, including the end token, and the distinct tokens."""
    words, vocab = split_words(column, lower=True)
    token_ids = np.insert(words.values, words.bounds[1:], len(vocab))
    return Ragged(token_ids, lengths_to_offsets(words.lengths + 1)), pa.concat_arrays(
        [vocab, _END_TOKEN]
    )


def _last_bytes(words: pa.Array) -> np.ndarray:
    word_bytes = Ragged.of_bytes(words)
    return np.append(0, word_bytes.values)[word_bytes.bounds[1:]] * (
        word_bytes.lengths > 0
    )


class Lexicon:
    """The broadcast vocabulary and the mapping from words to network symbols.

    The end token comes first, then words by descending ``worth`` (count per broadcast slot).
    """

    def __init__(
        self, word_counts: pa.Table, ending_masses: np.ndarray, settings: GruSettings
    ):
        self.words = word_counts["word"].combine_chunks()
        self.counts = word_counts["n"].to_numpy()
        self.n_predicted = min(settings.predicted_words, len(self.words))
        head_masses = self.counts[: self.n_predicted] + SMOOTHING
        head_ending_masses = np.bincount(
            _last_bytes(self.words[: self.n_predicted]), head_masses, 256
        )
        tail_masses = np.maximum(ending_masses - head_ending_masses, 0)
        ranks = np.argsort(np.argsort(-tail_masses, kind="stable"))
        self.ending_class = np.minimum(ranks, settings.ending_classes - 1)
        # Reserve smoothing mass in each class for an out-of-vocabulary word.
        self.masses = np.append(
            head_masses, np.bincount(self.ending_class, tail_masses) + SMOOTHING
        )

        cumulative = np.cumsum(np.sqrt(head_masses))
        thresholds = (
            cumulative[-1] * np.arange(settings.word_classes) / settings.word_classes
        )
        singleton_bounds = np.arange(self.n_predicted, len(self.masses) + 1)
        self.class_bounds = np.union1d(
            np.searchsorted(cumulative, thresholds), singleton_bounds
        )

    def symbols(self, words: pa.Array) -> np.ndarray:
        """Map each word to its network symbol id."""
        indices = (
            pc.index_in(words, self.words[: self.n_predicted]).fill_null(-1).to_numpy()
        )
        ending_symbols = self.n_predicted + self.ending_class[_last_bytes(words)]
        return np.where(indices >= 0, indices, ending_symbols).astype(np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights, the broadcast lexicon, and the counts of words outside the lexicon."""

    lexicon: Broadcast
    width: int
    weights: np.ndarray
    unlisted: DataFrame
    n_tokens: int
    n_distinct: int


def _count_tokens(batches: Batches) -> Batches:
    for batch in in_slices(batches, size=_TEXT_BYTES_PER_BATCH):
        tokens, vocab = _tokenize(batch["text"])
        yield pa.record_batch({"word": vocab, "n": np.bincount(tokens.values)})


def _training_pieces(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Encode texts as bounded-length chunks of ``symbols``, each with a hash key in ``draw``."""

    def split_into_chunks(batches: Batches) -> Batches:
        for batch in in_slices(batches):
            tokens, vocab = _tokenize(batch["text"])
            symbols = tokens.holding(lexicon.value.symbols(vocab)[tokens.values])
            chunks, chunk_indices = symbols.cut(_PIECE_TOKENS)
            columns = [
                batch["row"].take(chunk_indices.owners()),
                chunk_indices.values,
                chunks.as_binary(),
            ]
            yield pa.record_batch(columns, ["row", "number", "symbols"])

    keyed_texts = texts.select(xxhash64("doc_id", "text").alias("row"), "text")
    chunks = keyed_texts.mapInArrow(
        split_into_chunks, "row bigint, number bigint, symbols binary"
    )
    return chunks.select(xxhash64("row", "number").alias("draw"), "symbols")


def _train_round(
    shards: DataFrame,
    base_network: Network,
    settings: GruSettings,
    learning_rate: float,
    total_tokens: int,
) -> np.ndarray:
    """Train on each ``shard`` independently and average the results, weighted by token count."""
    class_bounds = base_network.class_bounds
    weights = base_network.weights.flat

    def train_shard(chunks: Iterable[np.ndarray]) -> tuple[np.ndarray, int]:
        network = Network(class_bounds, settings.width, weights)
        trainer = Trainer(network, settings.window, learning_rate)
        n_tokens = 0
        for symbols in map(
            np.concatenate, batch_by_size(chunks, len, _TOKENS_PER_BATCH)
        ):
            trainer.learn(
                symbols, math.ceil(len(symbols) / (settings.window * settings.updates))
            )
            n_tokens += len(symbols)
        return network.weights.flat, n_tokens

    def train_partition(batches: Batches) -> Batches:
        rows = (
            (shard, symbols.view(np.int32))
            for batch in batches
            for shard, symbols in zip(
                batch["shard"].to_pylist(), Ragged.of_bytes(batch["symbols"])
            )
        )
        # The last element accumulates the scale factors, the denominator of the weighted mean.
        sums = np.zeros(len(weights) + 1, np.int64)
        for _, shard_rows in groupby(rows, itemgetter(0)):
            shard_weights, n_tokens = train_shard(map(itemgetter(1), shard_rows))
            scale = n_tokens / total_tokens / _WEIGHT_STEP
            sums += np.rint(
                np.append(shard_weights.astype(np.float64), 1) * scale
            ).astype(np.int64)
        if sums[-1]:
            yield pa.record_batch({"at": np.arange(len(sums)), "part": sums})

    sums = (
        shards.mapInArrow(train_partition, "at bigint, part bigint")
        .groupBy("at")
        .sum("part")
        .toArrow()
    )
    totals = sums.sort_by("at")[1].to_numpy()
    return (totals[:-1] / totals[-1]).astype(np.float32)


def _train(
    texts: DataFrame, lexicon: Broadcast, settings: GruSettings, n_tokens: int
) -> np.ndarray:
    spark = texts.sparkSession
    class_bounds = lexicon.value.class_bounds
    n_shards = max(math.ceil(n_tokens / (settings.rounds * settings.shard_tokens)), 1)
    n_partitions = min(n_shards, get_shuffle_partitions(spark))
    scratch_dir = new_scratch_folder(spark)
    shard = pmod(xxhash64("draw"), lit(n_shards)).cast("int")
    chunks = _training_pieces(texts, lexicon).withColumn("shard", shard)
    by_round = chunks.withColumn("round", pmod("draw", lit(settings.rounds)))
    by_round.write.partitionBy("round").parquet(scratch_dir)

    weights = initial_weights(lexicon.value.masses, class_bounds, settings.width)
    learning_rates = np.geomspace(*settings.rates, settings.rounds).tolist()
    for round_id in list_partition_numbers(spark, scratch_dir, "round"):
        round_chunks = spark.read.schema(chunks.schema).parquet(
            f"{scratch_dir}/round={round_id}"
        )
        shards = round_chunks.repartitionById(
            n_partitions, "shard"
        ).sortWithinPartitions("shard", "draw")
        base_network = Network(class_bounds, settings.width, weights)
        weights = _train_round(
            shards, base_network, settings, learning_rates[round_id], n_tokens
        )
    return weights


def train_language_model(
    documents: DataFrame, settings: GruSettings = GruSettings()
) -> LanguageModel:
    """Train on the ASCII-lowercased words of each ``text``, followed by an end token.

    Null texts are treated as empty and rows are not deduplicated; ``doc_id`` is only used to spread
    duplicates across shards. Empty input gives a model with no known words. Words are selected for
    the broadcast by frequency relative to size, so a very long word qualifies if frequent enough.
    """
    texts = select_id_and_text(documents)
    batch_counts = texts.select("text").mapInArrow(
        _count_tokens, "word binary, n bigint"
    )
    counts = materialize(batch_counts.groupBy("word").agg(F.sum("n").alias("n")))
    slots = 1 + floor(length("word") / _PLACE_BYTES)
    counts = counts.withColumn("worth", floor(col("n") / slots))

    slots_by_bucket = Counter()
    ending_masses = np.zeros(256)
    n_tokens = 0
    n_distinct = 0
    groups = counts.groupBy(substring("word", -1, 1), floor_log2("worth"))
    stats = groups.agg(count("*"), F.sum("n"), F.sum(slots))
    for last_byte, bucket, n_words, n_occurrences, n_slots in stats.collect():
        slots_by_bucket[bucket] += n_slots
        ending_masses[int.from_bytes(last_byte)] += n_occurrences + SMOOTHING * n_words
        n_tokens = n_tokens + n_occurrences
        n_distinct = n_distinct + n_words

    is_end = length("word") == 0
    in_lexicon = is_end | (
        col("worth") >= min_count_threshold(slots_by_bucket, settings.listed_words)
    )
    lexicon_counts = counts.filter(in_lexicon).withColumn("is_end", is_end).toArrow()
    sort_keys = [
        ("is_end", "descending"),
        ("worth", "descending"),
        ("word", "ascending"),
    ]
    lexicon_counts = lexicon_counts.sort_by(sort_keys) or pa.table(
        {"word": _END_TOKEN, "n": [0]}
    )
    lexicon = broadcast_model(
        documents.sparkSession, Lexicon(lexicon_counts, ending_masses, settings)
    )

    weights = _train(texts, lexicon, settings, n_tokens)
    unlisted = counts.filter(~in_lexicon).select("word", "n")
    return LanguageModel(
        lexicon, settings.width, weights, unlisted, n_tokens, n_distinct
    )


def _look_up_tokens(
    batch: pa.RecordBatch, lexicon: Lexicon
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return partial scores and symbol ids, treating words outside the lexicon as unknown."""
    tokens, vocab = _tokenize(batch["text"])
    indices = pc.index_in(vocab, lexicon.words).fill_null(-1).to_numpy()
    counts = np.where(indices >= 0, lexicon.counts[indices], 0)
    symbols = lexicon.symbols(vocab)

    def sum_per_text(by_word: np.ndarray) -> np.ndarray:
        return sum(
            chunk.sums(by_word[chunk.values])
            for chunk in tokens.stretches(_TOKENS_PER_BATCH)
        )

    log_counts = np.log10(counts + SMOOTHING)
    is_unlisted = (indices < 0)[tokens.values]
    offsets = pa.array(lengths_to_offsets(tokens.counts(is_unlisted)), pa.int32())
    partial_scores = {
        "doc_id": batch["doc_id"],
        "n_tokens": tokens.lengths,
        "n_known": sum_per_text(counts > 0),
        "log_counts": sum_per_text(log_counts),
        "log_shares": sum_per_text(log_counts - np.log10(lexicon.masses[symbols])),
        "unlisted": pa.ListArray.from_arrays(
            offsets, vocab.take(tokens.values[is_unlisted])
        ),
    }
    return pa.record_batch(partial_scores), symbols[tokens.values]


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``score`` comes from the network. ``base_score`` is the smoothed unigram baseline from which
    training starts. A null or empty text consists of just the end token, and invalid UTF-8 is
    replaced with U+FFFD. Long texts are scored in full by carrying the hidden state across windows.
    Duplicate rows and rows with null ids are all scored, extra columns are ignored, and empty input
    returns no rows.
    """
    lexicon = model.lexicon
    width = model.width
    weights = model.weights

    def score_partition(batches: Batches) -> Batches:
        network = Network(lexicon.value.class_bounds, width, weights)
        lookups = (
            _look_up_tokens(b, lexicon.value)
            for b in in_slices(batches, size=_TEXT_BYTES_PER_BATCH)
        )
        for group in batch_by_size(
            lookups, lambda lookup: len(lookup[1]), 2 * _TOKENS_PER_BATCH
        ):
            score_batches, symbols = zip(*group)
            scores = pa.concat_batches(score_batches)
            texts = Ragged(
                np.concatenate(symbols),
                lengths_to_offsets(scores["n_tokens"].to_numpy()),
            )
            log_symbols = network.log_likelihoods(texts) / math.log(10)
            yield scores.append_column("log_symbols", pa.array(log_symbols))

    partial_scores = select_id_and_text(documents).mapInArrow(
        score_partition, _PARTIAL_SCORE_SCHEMA
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    corrections = (
        partial_scores.select("row", explode("unlisted").alias("word"))
        .join(model.unlisted, "word")
        .groupBy("row")
        .agg(count("*"), F.sum(log10(col("n") / SMOOTHING + 1)))
        .toDF("row", "n_found", "gain")
    )
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    gain = coalesce("gain", lit(0.0))
    return partial_scores.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("n_found", lit(0))).alias("n_known"),
        (col("log_counts") + gain - col("n_tokens") * log_total).alias("base_score"),
        (col("log_symbols") + col("log_shares") + gain).alias("score"),
    )
