"""Tests for the command line and the session's shared folder."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from lotledger.session import (
    run_concurrently,
    resolve_output_folder,
    get_shared_folder,
    materialize,
    materialize_with_cleanup,
)
from tests.builders import timestamp_at
from tests.support import tuples


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert resolve_output_folder(spark, None).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)


def test_staging_tables_are_removed_after_result_is_written(spark):
    def list_staging_tables():
        return set(Path(get_shared_folder(spark)).glob("staged-*"))

    def build():
        left_df, right_df = run_concurrently(
            spark, lambda: materialize(source_df), lambda: materialize(source_df)
        )
        assert len(list_staging_tables() - tables_before) == 2
        return left_df.union(right_df)

    source_df = materialize(spark.range(2))
    tables_before = list_staging_tables()
    assert materialize_with_cleanup(spark, build).count() == 4
    assert (
        tables_before < list_staging_tables()
        and len(list_staging_tables() - tables_before) == 1
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
