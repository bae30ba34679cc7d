"""The capture ingest job: audit the catalogue, scan readable files, write the frames table.

Outputs under one folder:

* ``capture_audit``  one row per catalogued file with its readability status;
* ``quarantine``     the files whose status is not ``ok``, with that status;
* ``frames``         one row per kept record (the scan), keyed by ``file_id, offset``;
* ``early_stops``    the record audit of files whose scan stopped at a corrupt record.

Every run writes each table whole as a new version, and readers take the newest
one that Spark committed (``read_ingested``).  So a rerun over the same input, or
a restart after the job was stopped at any point, leaves each table with exactly
the same rows: nothing is appended, and what a stopped run leaves is passed over.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.sources import captures
from packetlens.streaming import keyed_tables

AUDIT_TABLE = "capture_audit"
QUARANTINE_TABLE = "quarantine"
FRAMES_TABLE = "frames"
EARLY_STOPS_TABLE = "early_stops"


@dataclass(frozen=True)
class IngestResult:
    """The written tables, read back from storage."""

    frames: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    early_stops: DataFrame


_write = keyed_tables.write_version


def read_ingested(spark: SparkSession, out_dir: str) -> IngestResult:
    """The tables as the last runs left them; None for a table that no run finished."""
    tables = [FRAMES_TABLE, AUDIT_TABLE, QUARANTINE_TABLE, EARLY_STOPS_TABLE]
    return IngestResult(*[keyed_tables.read_latest(spark, f"{out_dir.rstrip('/')}/{name}") for name in tables])


def ingest_captures(catalogue: DataFrame, records: DataFrame, out_dir: str) -> IngestResult:
    """Run the ingest job over ``catalogue`` and ``records``, writing its tables under ``out_dir``."""
    base = out_dir.rstrip("/")
    audit = _write(captures.audit_captures(catalogue).drop("sensor"), f"{base}/{AUDIT_TABLE}")
    quarantine = _write(
        audit.filter(F.col("status") != "ok").select("file_id", "path", "status"), f"{base}/{QUARANTINE_TABLE}"
    )
    frames = _write(captures.scan_captures(catalogue, records), f"{base}/{FRAMES_TABLE}")
    early_stops = _write(
        captures.audit_records(catalogue, records).filter(F.col("stop_offset").isNotNull()),
        f"{base}/{EARLY_STOPS_TABLE}",
    )
    return IngestResult(frames=frames, audit=audit, quarantine=quarantine, early_stops=early_stops)
