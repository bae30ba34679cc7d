"""Bounded memory for jobs that hand whole texts to Python."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each batch exists several times: as rows, as Arrow buffers that grow by
# doubling, and in the Python worker.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m", "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside send Python at most 1,000 rows or about 4 MB at once.

    The session's own limits are restored afterwards.
    """
    before = {name: spark.conf.get(name) for name in BATCH_LIMITS}
    try:
        for name, limit in BATCH_LIMITS.items():
            spark.conf.set(name, limit)
        yield
    finally:
        for name, limit in before.items():
            spark.conf.set(name, limit)
