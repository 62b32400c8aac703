"""Storage and scoring for n-gram models, kept as sorted hash arrays in the shared folder.

A character's cost in bits is a sum of terms: the uniform baseline, plus the backoff penalty of each
known preceding context, minus the savings of each known n-gram ending in it. No terms are pruned.

Shard 0 holds the most frequent terms and stays in task memory; the rest are hash-partitioned. Each
task scores the texts it scans. N-grams that shard 0 cannot resolve are buffered, then looked up in
bulk by loading the other shards one at a time. This needs no shuffle or broadcast, and a task holds
at most two shards regardless of model size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, size, when

from lotledger.llm.batches import Ragged, lengths_to_offsets, concat_ranges
from lotledger.llm.ngrams import (
    N_SYMBOLS,
    Ngrams,
    NgramSpec,
    Terms,
    group_by_language,
    ngram_windows,
)
from lotledger.llm.shared_tables import SharedTable, write_shared_table
from lotledger.llm.tables import min_count_threshold, floor_log2

T = TypeVar("T")

# A text's bits per character under each model that scored it, ordered by language and fold.
TEXT_SCORES_TYPE = (
    "struct<models:array<struct<bits:double,lang:string,fold:int>>,n_predicted:bigint>"
)
# Fixed-point resolution of terms. Sums are exact in any order, so duplicates get identical scores.
BIT_STEP = 2.0**-24
_UNIFORM_STEPS = round(math.log2(N_SYMBOLS) / BIT_STEP)
# Approximate number of n-gram occurrences and text scores to buffer per pass over the shards.
_PUT_ASIDE = 500_000


@dataclass(frozen=True)
class NgramModels:
    """A handle to the stored models of ``languages``, with ``n_folds`` models per language.

    ``terms`` has a ``key``, a ``lang`` and per-fold fixed-point ``steps``, sorted within shards.
    """

    spec: NgramSpec
    n_folds: int
    languages: SharedTable
    terms: SharedTable
    n_shards: int

    def read(
        self, batches: Iterable[tuple[pa.RecordBatch, T]]
    ) -> Iterator[tuple[pa.Array, T]]:
        """Score each batch's ``text``, yielding a ``TEXT_SCORES_TYPE`` array and the batch's payload.

        Runs inside a task. Each text is scored by the models of its ``lang``, or by all models if
        that language has none.
        """
        return _ShardedScorer(self).read(batches)


def store_models(
    spec: NgramSpec, n_folds: int, languages: DataFrame, terms_by_key: DataFrame
) -> NgramModels:
    """Shard and write a table with each ``key``, its ``uses`` count and its list of ``terms``."""
    histogram = dict(
        terms_by_key.groupBy(floor_log2("uses")).agg(F.sum(size("terms"))).collect()
    )
    min_count = min_count_threshold(histogram, spec.max_ngrams)
    n_rare = sum(
        n_terms for bucket, n_terms in histogram.items() if 1 << bucket < min_count
    )
    n_rare_shards = math.ceil(n_rare / spec.max_ngrams)
    shard = when(
        col("uses") < min_count, 1 + pmod("key", lit(max(n_rare_shards, 1)))
    ).otherwise(0)
    terms = terms_by_key.select(
        shard.cast("int").alias("shard"), "key", inline("terms")
    )
    sharded = terms.repartitionById(1 + n_rare_shards, "shard").sortWithinPartitions(
        "shard", "key"
    )
    tables = write_shared_table(languages), write_shared_table(sharded, "shard")
    return NgramModels(spec, n_folds, *tables, n_shards=1 + n_rare_shards)


class _Found(NamedTuple):
    """Term lookup results: the query key index, language id and steps of each match."""

    places: np.ndarray
    languages: np.ndarray
    steps: np.ndarray

    def take(self, chosen: np.ndarray | slice) -> "_Found":
        return _Found(*(column[chosen] for column in self))


class _Shard:
    def __init__(self, models: NgramModels, number: int, languages: pa.Array):
        schema = pa.schema(
            {"key": pa.int64(), "lang": pa.string(), "steps": pa.list_(pa.int64())}
        )
        table = models.terms.load(schema, shard=number)
        self._keys = table["key"].to_numpy()
        self._languages = pc.index_in(table["lang"], languages).fill_null(-1).to_numpy()
        self._steps = (
            pc.list_flatten(table["steps"]).to_numpy().reshape(-1, models.n_folds)
        )

    def find(self, keys: np.ndarray) -> _Found:
        starts = np.searchsorted(self._keys, keys)
        n_terms = np.searchsorted(self._keys, keys, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), n_terms)
        term_indices = concat_ranges(starts, n_terms)
        return _Found(
            key_indices, self._languages[term_indices], self._steps[term_indices]
        )


class _ScoreAccumulator:
    """Running fixed-point scores for a subset of a batch's rows, per language and fold."""

    def __init__(self, row_indices: np.ndarray, lang_ids: range, n_folds: int):
        self.rows, self.languages = row_indices, lang_ids
        self.n_predicted = np.zeros(len(row_indices), np.int64)
        self.steps = np.zeros((len(row_indices), len(lang_ids), n_folds), np.int64)

    def add(self, ngrams: Ngrams, terms: Terms, matches: _Found) -> None:
        for lang_index, lang_id in enumerate(self.languages):
            lang_matches = matches.take(matches.languages == lang_id)
            for fold, steps in enumerate(lang_matches.steps.T):
                steps_by_key = np.zeros(len(terms.keys), np.int64)
                steps_by_key[lang_matches.places] = steps
                self.steps[:, lang_index, fold] += ngrams.totals(
                    sum(map(steps_by_key.take, terms.places))
                )

    def readings(self, lang_names: pa.Array) -> pa.Array:
        bits = (
            self.steps / self.n_predicted[:, None, None] + _UNIFORM_STEPS
        ) * BIT_STEP
        _, lang_indices, folds = np.indices(bits.shape, np.int32).reshape(3, -1)
        model_scores = pa.StructArray.from_arrays(
            [bits.ravel(), lang_names.take(lang_indices + self.languages.start), folds],
            ["bits", "lang", "fold"],
        )
        row_scores = Ragged(
            model_scores, np.arange(len(bits) + 1) * bits[0].size
        ).as_lists()
        return pa.StructArray.from_arrays(
            [row_scores, self.n_predicted], ["models", "n_predicted"]
        )


class _ShardedScorer:
    """A per-task scorer that caches shard 0 and buffers n-gram lookups for the other shards."""

    def __init__(self, models: NgramModels):
        languages = models.languages.load(pa.schema({"lang": pa.string()}))
        self._models = models
        self._names = languages["lang"].combine_chunks().sort()
        self._numbers = {
            lang: lang_id for lang_id, lang in enumerate(self._names.to_pylist())
        }
        self._most_used = _Shard(models, 0, self._names)
        self._aside: list[tuple[_ScoreAccumulator, Ngrams]] = []
        self._n_waiting = 0

    def _begin(
        self, texts: pa.Array, lang: str | None, row_indices: np.ndarray
    ) -> _ScoreAccumulator:
        lang_id = self._numbers.get(lang)
        lang_ids = (
            range(len(self._names)) if lang_id is None else range(lang_id, lang_id + 1)
        )
        acc = _ScoreAccumulator(row_indices, lang_ids, self._models.n_folds)
        self._n_waiting += len(row_indices) + acc.steps.size
        for ngrams, n_predicted in ngram_windows(
            texts.take(row_indices), self._models.spec
        ):
            terms = Terms.of(ngrams.grams)
            matches = self._most_used.find(terms.keys)
            acc.add(ngrams, terms, matches)
            acc.n_predicted += n_predicted
            if self._models.n_shards > 1:
                # A key's terms for all languages share a shard, so only misses need another lookup.
                is_missing = np.ones(len(terms.keys), bool)
                is_missing[matches.places] = False
                unresolved = ngrams.only(
                    is_missing.take(terms.places).any(axis=0) & ngrams.real
                )
                self._aside.append((acc, unresolved))
                self._n_waiting += len(unresolved.uses.values)
                if self._n_waiting > 2 * _PUT_ASIDE:
                    self._settle()
        return acc

    def _find_rare(self, keys: np.ndarray) -> _Found:
        shard_ids = 1 + keys % (self._models.n_shards - 1)
        by_shard = Ragged(
            np.argsort(shard_ids, kind="stable"),
            lengths_to_offsets(np.bincount(shard_ids)),
        )
        shard_matches = [self._most_used.find(keys[:0])]
        for shard_id, key_indices in enumerate(by_shard):
            if len(key_indices):
                matches = _Shard(self._models, shard_id, self._names).find(
                    keys[key_indices]
                )
                shard_matches.append(
                    matches._replace(places=key_indices[matches.places])
                )
        matches = _Found(*map(np.concatenate, zip(*shard_matches)))
        return matches.take(np.argsort(matches.places, kind="stable"))

    def _settle(self) -> None:
        pending, self._aside, self._n_waiting = self._aside, [], 0
        if not pending:
            return
        pending_terms = [Terms.of(ngrams.grams) for _, ngrams in pending]
        matches = self._find_rare(
            np.concatenate([terms.keys for terms in pending_terms])
        )
        spans = pairwise(
            lengths_to_offsets([len(terms.keys) for terms in pending_terms])
        )
        for (acc, ngrams), terms, span in zip(pending, pending_terms, spans):
            span_matches = matches.take(slice(*np.searchsorted(matches.places, span)))
            acc.add(
                ngrams,
                terms,
                span_matches._replace(places=span_matches.places - span[0]),
            )

    def _finished(
        self, pending: list[tuple[list[_ScoreAccumulator], T]]
    ) -> Iterator[tuple[pa.Array, T]]:
        self._settle()
        for accumulators, payload in pending:
            scores = pa.concat_arrays(
                [acc.readings(self._names) for acc in accumulators]
            )
            yield scores.take(
                np.argsort(np.concatenate([acc.rows for acc in accumulators]))
            ), payload

    def read(
        self, batches: Iterable[tuple[pa.RecordBatch, T]]
    ) -> Iterator[tuple[pa.Array, T]]:
        pending = []
        for batch, payload in batches:
            accumulators = [
                self._begin(batch["text"], *group) for group in group_by_language(batch)
            ]
            pending.append((accumulators, payload))
            if self._n_waiting > _PUT_ASIDE or not self._aside:
                yield from self._finished(pending)
                pending = []
        yield from self._finished(pending)
