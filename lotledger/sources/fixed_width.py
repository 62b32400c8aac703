"""Read fixed-width text files into string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    lit,
    monotonically_increasing_id,
    nullif,
    substring,
)

from lotledger.functions.text import is_blank
from lotledger.session import checkpointed

# Field name -> (start, end) in code points, 1-based and inclusive. Gaps between fields are allowed.
Layout = Mapping[str, tuple[int, int]]


def slice_fields(lines: DataFrame, layout: Layout) -> DataFrame:
    """Drop blank lines and add one column per field of ``line_text``.

    Leading and trailing spaces and tabs are trimmed. Fields that are empty or lie past the end of
    a short line are null.
    """
    padding, empty = lit(" \t"), lit("")
    fields = {
        name: nullif(
            btrim(substring("line_text", start, end - start + 1), padding), empty
        )
        for name, (start, end) in layout.items()
    }
    return lines.filter(~is_blank("line_text")).withColumns(fields)


def read_fixed_width(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read UTF-8 fixed-width files as one row per non-blank line."""
    return slice_fields(spark.read.text(path).toDF("line_text"), layout).select(*layout)


def read_numbered_lines(
    spark: SparkSession, path: str, per_file: bool = False
) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line_text``, numbered in file path order.

    Lines are numbered within each input split and offset by the row counts of preceding splits,
    so only one row per split is sorted. With ``per_file``, numbering restarts at 1 for each file.
    """
    split_key = ["file_path", "file_block_start"]
    lines_df = checkpointed(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in (*split_key, "file_name")],
            col("value").alias("line_text"),
            monotonically_increasing_id().alias("counter"),
        )
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("n"), F.max("counter").alias("last")
    )
    cumulative_window = Window.partitionBy(["file_path"] if per_file else []).orderBy(
        *split_key
    )
    offset = F.sum("n").over(cumulative_window) - col("last")
    joined_df = lines_df.join(splits_df.withColumn("shift", offset), split_key)
    line_id = (col("counter") + col("shift")).alias("line_id")
    return joined_df.select(line_id, "file_name", "line_text")
