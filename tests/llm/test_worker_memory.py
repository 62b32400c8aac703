"""Tests that workers use small Arrow batches and release memory freed by earlier tasks."""

import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

import lotledger
from lotledger.llm.packing import pack_documents
from lotledger.session import ARROW_BATCH_BYTES, limit_arrow_batch_size
from tests.support import settings

# Retain every hundredth array to fragment the heap, leaving freed blocks between live ones.
AFTER_PRIOR_TASK_SCRIPT = """
import mmap
import numpy as np
import pyarrow as pa
from lotledger.llm.batches import in_slices

def resident():
    return int(open("/proc/self/statm").read().split()[1]) * mmap.PAGESIZE

batch = pa.record_batch({"text": ["a", None]})
arrays = [np.ones(50_000, np.uint8) for _ in range(2001)][::100]
before = resident()
next(in_slices(iter([batch])))
print(before - resident())
"""


def test_task_releases_memory_freed_by_previous_task():
    root = Path(lotledger.__file__).parent.parent
    released_bytes = subprocess.check_output(
        [sys.executable, "-c", AFTER_PRIOR_TASK_SCRIPT], cwd=root
    )
    assert int(released_bytes) > 70e6


def test_packing_limits_arrow_batch_size(spark, vocabulary, library_ids, batch_sizes):
    text = " word" * 4000
    documents = spark.range(0, 600, 1, 1).toDF("doc_id").withColumn("text", lit(text))
    n_tokens = pack_documents(documents, vocabulary).agg(F.sum("length")).first()[0]
    assert n_tokens == 600 * (len(library_ids(text)) + 1)
    assert max(batch_sizes()) < 5e6 < 12e6 <= sum(batch_sizes())


def test_explicit_session_batch_size_is_not_overridden(spark):
    with settings(spark, {ARROW_BATCH_BYTES: 123456}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(ARROW_BATCH_BYTES) == "123456"
