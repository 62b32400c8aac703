"""Chart series as JSON lines: one object per property, with its key, ``labels`` and ``values``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct, to_json

from lotledger.domain import LOT_KEY
from lotledger.functions.numbers import as_integer
from lotledger.sources.snapshots import write_lines


def write_series(series: DataFrame, path: str) -> str:
    """Write each property's ``labels`` and ``amounts``, and return the output folder."""
    line = to_json(struct(*LOT_KEY, "labels", col("amounts").alias("values")))
    return write_lines(series.select(line), path)


def read_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line as ``series_json`` and extract its key, even if the JSON is malformed."""
    key_cols = [
        as_integer(regexp_extract("value", f'"{c}":([^,}}]*)', 1)).alias(c)
        for c in LOT_KEY
    ]
    return spark.read.text(folder).select(*key_cols, col("value").alias("series_json"))
