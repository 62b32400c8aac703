"""A hierarchical group-means model that predicts out of fold to prevent target leakage."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    coalesce,
    col,
    explode,
    grouping_id,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lotledger.domain import LOT_KEY
from lotledger.operators.joins import lookup_skewed
from lotledger.sources.snapshots import read_snapshot, write_snapshot

N_FOLDS = 5
# Pseudo-count that shrinks each group's mean towards its parent group's mean.
PRIOR_WEIGHT = 3.0


def _with_fold(df: DataFrame) -> DataFrame:
    return df.withColumn("fold", pmod(xxhash64(*LOT_KEY), lit(N_FOLDS)).cast("int"))


def _replicate_to_training_folds(df: DataFrame) -> DataFrame:
    """Replicate each row into the training set of every fold except its own."""
    other_folds = array_remove(sequence(lit(0), lit(N_FOLDS - 1)), col("fold"))
    return _with_fold(df).withColumn("fold", explode(other_folds))


def _group_sums(
    df: DataFrame, levels: Sequence[str], value: Column, weight: Column
) -> DataFrame:
    """Sum the weights and weighted values per fold and group, at every ``depth`` of the hierarchy."""
    depth = len(levels) - bit_count(grouping_id())
    grouping_sets = [["fold", *levels[:n]] for n in range(len(levels) + 1)]
    return df.groupingSets(grouping_sets, "fold", *levels).agg(
        depth.alias("depth"),
        F.sum(weight).alias("n"),
        F.sum(weight * value).alias("total"),
    )


def _with_group_mean(
    df: DataFrame, sums: DataFrame, levels: Sequence[str], output_col: str
) -> DataFrame:
    """Add the smoothed mean of each row's finest group. Unseen groups fall back to their parent's mean."""
    df = df.withColumn(output_col, lit(None).cast("double"))
    for depth in range(len(levels) + 1):
        join_keys = ["fold", *levels[:depth]]
        prior = coalesce(output_col, col("total") / col("n"))
        smoothed = (col("total") + PRIOR_WEIGHT * prior) / (col("n") + PRIOR_WEIGHT)
        level_sums = sums.filter(col("depth") == depth).select(*join_keys, "n", "total")
        df = lookup_skewed(df, level_sums, join_keys).withColumn(
            output_col, coalesce(smoothed, output_col)
        )
        df = df.drop("n", "total")
    return df.fillna({output_col: 0.0})


@dataclass(frozen=True)
class EffectsModel:
    """Predicts ``target`` as a property type (kind) effect plus a location (place) effect.

    Levels are ordered from coarse to fine. Each property is assigned a fold by hashing its key
    and is predicted only from the other folds, in both training and scoring. Location effects
    are Cauchy-weighted means: a residual of ``outlier_scale`` gets half weight and larger ones
    progressively less, so an outlier such as a misplaced decimal point does not skew a whole block.
    """

    kind_levels: Sequence[str]
    place_levels: Sequence[str]
    outlier_scale: float

    def train(self, df: DataFrame, model_path: str) -> None:
        """Fit on rows with a non-null ``target`` and save the model under ``model_path``."""
        train_df = _replicate_to_training_folds(df.filter(isnotnull("target")))
        sums = _group_sums(train_df, self.kind_levels, col("target"), lit(1.0))
        kind_sums = write_snapshot(sums, f"{model_path}/kinds")
        with_kind_effect = _with_group_mean(
            train_df, kind_sums, self.kind_levels, "kind_effect"
        )
        residual = col("target") - col("kind_effect")
        weight = 1 / (1 + (residual / self.outlier_scale) ** 2)
        sums = _group_sums(with_kind_effect, self.place_levels, residual, weight)
        write_snapshot(sums, f"{model_path}/places")

    def score(self, df: DataFrame, model_path: str) -> DataFrame:
        """Add an ``estimate`` column using the model saved under ``model_path``."""
        kind_sums = read_snapshot(df.sparkSession, f"{model_path}/kinds")
        place_sums = read_snapshot(df.sparkSession, f"{model_path}/places")
        scored = _with_group_mean(
            _with_fold(df), kind_sums, self.kind_levels, "kind_effect"
        )
        scored = _with_group_mean(scored, place_sums, self.place_levels, "place_effect")
        estimate = col("kind_effect") + col("place_effect")
        return scored.select(*df.columns, estimate.alias("estimate"))
