"""Join helpers that handle skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from lotledger.domain import LOT_KEY
from lotledger.session import (
    get_broadcast_rows,
    get_hot_group_rows,
    get_shuffle_partitions,
)

# Array length assumed when sizing salt buckets: roughly the number of lots in a high-rise building.
_LONG_LIST_THRESHOLD = 1000


def lookup_by_key(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = LOT_KEY,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` on plain columns, allowing shuffle reuse and partition pruning.

    Null keys never match. Use ``lookup_skewed`` if ``df`` may be skewed on the join key.
    """
    value_cols = [
        name
        for name in lookup_df.columns
        if name not in keys and how not in ("semi", "anti")
    ]
    return df.join(lookup_df, list(keys), how).select(*df.columns, *value_cols)


def lookup_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = LOT_KEY,
    how: str = "left",
) -> DataFrame:
    """Join ``lookup_df`` to ``df`` with null-safe key equality, tolerating key skew in ``df``.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Adaptive query execution (AQE) broadcasts
    the lookup table if it is small, and otherwise splits skewed partitions. However, it does not
    split a join that shares its partitioning with an upstream or downstream aggregation, such as
    a join to per-key aggregates. Packing the join keys into one struct prevents that sharing.
    """
    join_key = struct(*keys).alias("_key")
    keyed_lookup = lookup_df.select(
        join_key, *[name for name in lookup_df.columns if name not in keys]
    )
    return df.select("*", join_key).join(keyed_lookup, "_key", how).drop("_key")


def join_large_lists(
    df: DataFrame, lists_df: DataFrame, keys: Sequence[str], id_col: str
) -> DataFrame:
    """Inner-join each row to the large array stored for its key in ``lists_df``.

    The output is far larger than the input, which AQE cannot predict, so hot keys are salted: the
    array is replicated once per salt bucket and rows are assigned to buckets by hashing ``id_col``.
    The partition count is explicit to stop Spark from coalescing the small input partitions.
    """
    spark = df.sparkSession
    rows_per_salt = max(get_hot_group_rows(spark) // _LONG_LIST_THRESHOLD, 1)
    salt_counts = df.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_copies")
    )
    n_salts = col("_copies")
    salted = (
        lookup_skewed(df, salt_counts.filter(n_salts > 1), keys)
        .withColumn("_salt", pmod(xxhash64(id_col), coalesce(n_salts, lit(1))))
        .repartition(get_shuffle_partitions(spark), *keys, "_salt")
    )
    salt_values = explode(sequence(lit(0), n_salts - 1))
    replicated = lists_df.join(salt_counts, list(keys)).withColumn("_salt", salt_values)
    value_cols = [name for name in lists_df.columns if name not in keys]
    return salted.join(replicated.hint("merge"), [*keys, "_salt"]).select(
        *df.columns, *value_cols
    )


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter to skip expensive work on rows that a later join on ``keys`` would drop.

    Each distinct key sets one bit in a fixed-size bitmap of 64-bit words, and only non-zero words
    are broadcast. Applying the filter therefore needs no shuffle and works for any number of keys.
    There are no false negatives; the false positive rate is the fraction of bits set.
    """
    key_hash = xxhash64(*(col(key.name).cast(key.dataType) for key in keys.schema))
    word_index = pmod(
        shiftright(key_hash, 6), lit(get_broadcast_rows(keys.sparkSession))
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0)
    return lambda df: df.join(broadcast(bitmap), is_set, "semi")
