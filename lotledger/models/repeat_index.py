"""Estimate an assessment index from repeated certificates for the same properties.

This is the repeat-sales regression of Bailey, Muth and Nourse (1963), applied to assessments.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, log

from lotledger.functions.dates import period_columns, period_number
from lotledger.operators.history import with_growth


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system by conjugate gradients, given its matrix-vector product."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > 1e-28 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution


def _fit_commune(spans: pa.Table) -> pa.Table:
    """Solve one commune's normal equations, one unknown per period, without forming a matrix."""
    endpoints = np.stack([spans["earlier"].to_numpy(), spans["later"].to_numpy()])
    periods = np.unique(endpoints)
    start_idx, end_idx = np.searchsorted(periods, endpoints)
    pair_counts = spans["n_pairs"].to_numpy()

    is_connected = np.arange(len(periods)) == 0
    while (is_frontier := is_connected[start_idx] != is_connected[end_idx]).any():
        is_connected[start_idx[is_frontier]] = is_connected[end_idx[is_frontier]] = True
    is_free = is_connected & (periods != periods[0])

    def sum_by_period(values: np.ndarray, sign: int) -> np.ndarray:
        end_sums, start_sums = (
            np.bincount(idx, values, len(periods)) for idx in (end_idx, start_idx)
        )
        return end_sums + sign * start_sums

    log_index = _solve_conjugate_gradient(
        lambda x: is_free
        * sum_by_period(pair_counts * (x[end_idx] - x[start_idx]), -1),
        is_free * sum_by_period(spans["rise"].to_numpy(), -1),
    )
    n_pairs = sum_by_period(pair_counts, 1)
    columns = {
        "commune_code": np.full(len(periods), spans["commune_code"][0].as_py()),
        "period": periods,
        "index_value": 100 * np.exp(log_index),
        "n_pairs": n_pairs.astype(np.int64),
    }
    return pa.table(columns).filter(is_connected)


def fit_commune_indexes(totals: DataFrame) -> DataFrame:
    """Fit each commune's index for the periods connected by repeat pairs to its first (base 100).

    Least squares needs only the pair count and total log growth between each two periods. Spark
    pre-aggregates these, so the solver receives a few dozen rows regardless of commune size.
    """
    spans = (
        with_growth(totals)
        .filter(isnotnull("previous_amount"))
        .withColumn("later", period_number())
        .withColumn("earlier", col("later") - col("gap_semesters"))
        .groupBy("commune_code", "earlier", "later")
        .agg(
            count("*").alias("n_pairs"),
            F.sum(log(col("amount") / col("previous_amount"))).alias("rise"),
        )
    )
    fitted = spans.groupBy("commune_code").applyInArrow(
        _fit_commune,
        "commune_code bigint, period bigint, index_value double, n_pairs bigint",
    )
    return fitted.select(
        "commune_code", *period_columns(col("period")), "index_value", "n_pairs"
    )
