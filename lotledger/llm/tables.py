"""Reader for the landed corpus tables, and column expressions shared by the operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, make_valid_utf8

from lotledger.sources.tables import table_path


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``embeddings``, ``conversations`` or ``pages``."""
    return spark.read.parquet(table_path(input_dir, name))


def sanitize_utf8(name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid output name collisions."""
    return documents.select(col("doc_id").cast("bigint"), sanitize_utf8(), *extra_cols)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def held_out(n_folds: int) -> Column:
    """Return whether a document belongs to the fold held out from training.

    The fold is the CRC-32 of the id as a string, modulo ``n_folds``. Null ids belong to no fold.
    """
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def floor_log2(count_col: str) -> Column:
    """Return the floor of the base-2 logarithm of a positive count."""
    return length(F.bin(count_col)) - 1


def min_count_threshold(log2_histogram: Mapping[int, int], limit: int) -> int:
    """Return the smallest power of two that at most ``limit`` counts meet or exceed.

    ``log2_histogram`` maps each ``floor_log2`` bucket to the number of counts in it.
    """
    cumulative_count = 0
    for exponent in sorted(log2_histogram, reverse=True):
        cumulative_count += log2_histogram[exponent]
        if cumulative_count > limit:
            return 2 << exponent
    return 1
