"""Storage for a multi-semester roll in which each semester can be overwritten independently."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.domain import PERIOD_KEY, Period
from lotledger.functions.dates import in_period
from lotledger.sources.folders import list_child_names
from lotledger.sources.snapshots import (
    find_current_version,
    read_snapshot,
    reuse_or_publish,
    write_snapshot,
)
from lotledger.sources.tables import ROLL_SCHEMA


class PeriodStore:
    """A base table partitioned by period, plus one table for each period loaded afterwards.

    A loaded period overrides the same period in the base table. A load writes only that period's
    rows and takes effect atomically when the write completes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._start = f"{path}/start"
        self._loaded = f"{path}/loaded"

    def start_with(self, roll: DataFrame) -> None:
        """Write the base table, unless the store is already initialized."""
        reuse_or_publish(
            self._spark, self._start, roll.write.partitionBy(*PERIOD_KEY).parquet
        )

    def replace(self, period: Period, roll: DataFrame) -> None:
        """Overwrite ``period`` with the matching rows from ``roll``."""
        write_snapshot(roll.filter(in_period(period)), f"{self._loaded}/{period}")

    def read(self) -> DataFrame:
        """Return the current rows for all periods."""
        roll = read_snapshot(self._spark, self._start, ROLL_SCHEMA)
        for period_name in list_child_names(self._spark, self._loaded):
            path = f"{self._loaded}/{period_name}"
            if find_current_version(self._spark, path):
                period_df = read_snapshot(self._spark, path, ROLL_SCHEMA)
                roll = roll.filter(~in_period(Period.parse(period_name))).unionByName(
                    period_df
                )
        return roll
