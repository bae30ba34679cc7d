"""Loading the capture catalogue, capture records and rule lines.

The three inputs are plain tables (Parquet here) as a capture collector and a
rule feed deliver them:

* ``capture_files``   one row per catalogued capture file, with its first 24 bytes;
* ``capture_records`` one row per record of a capture file (16-byte record
  header split into columns, plus the captured frame bytes);
* ``rule_lines``      one row per line of a Snort-style rule file.

Only the columns a query needs are selected downstream, so Parquet column
pruning and filter pushdown reach the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

CAPTURE_FILES = "capture_files"
CAPTURE_RECORDS = "capture_records"
RULE_LINES = "rule_lines"


@dataclass(frozen=True)
class CaptureTables:
    """The three input tables of a detection run."""

    capture_files: DataFrame
    capture_records: DataFrame
    rule_lines: DataFrame


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str) -> CaptureTables:
    """Read ``capture_files``, ``capture_records`` and ``rule_lines`` from ``base_dir``."""
    return CaptureTables(
        capture_files=read_table(spark, base_dir, CAPTURE_FILES),
        capture_records=read_table(spark, base_dir, CAPTURE_RECORDS),
        rule_lines=read_table(spark, base_dir, RULE_LINES),
    )
