"""Tables that Spark writes to shared storage and that tasks load one partition at a time."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame

from lotledger.session import new_scratch_folder
from lotledger.sources.folders import qualify_path
from lotledger.sources.listing import open_folder


@dataclass(frozen=True)
class SharedTable:
    """A handle that lets tasks read data too large to broadcast. It survives executor loss."""

    uri: str

    def load(self, schema: pa.Schema, **partition_values: int) -> pa.Table:
        """Load one partition within a task, in write order. A missing partition has no rows."""
        root = open_folder(self.uri)
        if root.get_file_info("").type == fs.FileType.NotFound:
            raise FileNotFoundError(
                f"{self.uri} is gone, or is not shared with this executor"
            )
        partition_dir = "/".join(
            f"{name}={value}" for name, value in partition_values.items()
        )
        entries = root.get_file_info(
            fs.FileSelector(partition_dir, allow_not_found=True)
        )
        tables = []
        for path in sorted(
            entry.path for entry in entries if entry.extension == "parquet"
        ):
            with root.open_input_file(path) as file:
                table = pq.ParquetFile(file).read(schema.names, use_threads=False)
                tables.append(table.cast(schema))
        return pa.concat_tables(tables or [schema.empty_table()])


def write_shared_table(df: DataFrame, *partition_by: str) -> SharedTable:
    """Write ``df`` partitioned by integer columns. Each partition must fit in a task's memory."""
    folder = new_scratch_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(folder)
    return SharedTable(qualify_path(df.sparkSession, folder))
