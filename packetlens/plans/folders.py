"""Jobs over folders of raw pcap files, without a catalogue: detection, audit and packet count.

Each file's header says whether it can be scanned; records are then read as byte
ranges on many tasks (see ``packetlens.sources.pcap_files``).  Files that cannot
be read are listed with the reason and never end a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.operators.decode import decode_packets
from packetlens.operators.detect import count_alerts, match_signatures
from packetlens.plans.detection import compiled_rules, write_report
from packetlens.session import cut_lineage
from packetlens.sources.captures import audit_captures
from packetlens.sources.pcap_files import count_records, read_headers, record_ranges, resolve, scan_pcap_files
from packetlens.sources.pcap_source import SPLIT_BYTES, list_files
from packetlens.sources.rules import read_rule_files


def refuse_existing(folder: str) -> None:
    """Fail if there is anything at ``folder``; jobs call this before they write."""
    filesystem, path = resolve(folder)
    if filesystem.get_file_info(path).type.name != "NotFound":
        raise FileExistsError(f"the output folder exists already: {folder}")


def catalogue_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A catalogue of all files under ``folder``, empty ones included: ``file_id, path, sensor, size, header``.

    ``file_id`` is a hash of the path; ``sensor`` is null.
    """
    listed = spark.createDataFrame(list_files(folder), "path string, size bigint").withColumn("file_id", F.xxhash64("path"))
    headed = read_headers(listed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file_id"))
    return cut_lineage(headed.select("file_id", "path", F.lit(None).cast("string").alias("sensor"), "size", "header"))


def _readable(catalogue: DataFrame) -> DataFrame:
    return audit_captures(catalogue).where("status = 'ok'").select("file_id", "path", F.col("path").alias("location"))


def audit_folder(spark: SparkSession, captures: str, split_size: int = SPLIT_BYTES) -> DataFrame:
    """Which files under ``captures`` can be scanned, how far, and why not further.

    ``name, size, magic, link_type, status, packets, stop_offset, stop_reason``;
    the last three are null for files that cannot be scanned, and the last two
    for files without a corrupt record.  Frames are not read.
    """
    catalogue = catalogue_folder(spark, captures)
    counted = count_records(record_ranges(_readable(catalogue), split_size))
    audited = audit_captures(catalogue).join(counted, "file_id", "left")
    packets = F.when(F.col("status") == "ok", F.coalesce("packets", F.lit(0).cast("bigint")))
    return audited.select(F.substring_index("path", "/", -1).alias("name"), "size", "magic", "link_type", "status", packets.alias("packets"), "stop_offset", "stop_reason")


def count_packets_in(spark: SparkSession, captures: str, out: str, split_size: int = SPLIT_BYTES) -> DataFrame:
    """One row, ``packets``: records of all readable pcap files under ``captures``.

    Writes the line ``ALL<TAB>number`` to the folder ``out``, which may not exist yet.
    """
    refuse_existing(out)
    counted = count_records(record_ranges(_readable(catalogue_folder(spark, captures)), split_size))
    total = cut_lineage(counted.agg(F.coalesce(F.sum("packets"), F.lit(0)).cast("bigint").alias("packets")))
    total.select(F.concat(F.lit("ALL\t"), "packets")).write.text(out)
    return total


def detect_in(spark: SparkSession, captures: str, rules: str, out: str, k: int = 0, split_size: int = SPLIT_BYTES) -> DataFrame:
    """Run detection over the pcap files under ``captures`` with the rule files at ``rules``.

    Writes ``<out>/report``, the alert counts as text lines in key order, and
    ``<out>/audit``, every file and why it was or was not scanned.  ``out`` may not
    exist yet.  Returns the alert counts.
    """
    refuse_existing(out)
    catalogue = catalogue_folder(spark, captures)
    audit_captures(catalogue).drop("sensor").write.parquet(f"{out.rstrip('/')}/audit")
    compiled = cut_lineage(compiled_rules(read_rule_files(spark, rules)))
    alerts = match_signatures(decode_packets(scan_pcap_files(_readable(catalogue), split_size)), compiled, k)
    counts = cut_lineage(count_alerts(alerts))
    write_report(counts, f"{out.rstrip('/')}/report")
    return counts
