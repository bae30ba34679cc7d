"""``spark.read.format("pcap")``: the records of pcap files as a Spark data source.

    spark.dataSource.register(PcapDataSource)
    spark.read.format("pcap").load("hdfs:///captures")

reads every file by one task.  ``read_pcap`` also splits large files: it first
finds where records start in each byte range, which takes a Spark job of its own.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from packetlens.session import scratch_path
from packetlens.sources import pcap_files
from packetlens.sources.captures import PCAP_HEADER_BYTES

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "path string, offset bigint, ts timestamp, incl_len int, orig_len bigint, frame binary"
SPLIT_BYTES = 128 << 20


def list_files(folder: str) -> list[tuple[str, int]]:
    """Location and size of every file under ``folder``, empty ones included; hidden files are passed over."""
    from pyarrow import fs

    filesystem, base = pcap_files.resolve(folder)
    scheme = folder[: folder.index(base)] if "://" in folder and base in folder else ""
    found = filesystem.get_file_info(fs.FileSelector(base, recursive=True))
    return sorted((scheme + f.path, f.size) for f in found if f.type == fs.FileType.File and not f.base_name.startswith((".", "_")))


@dataclass
class RecordRange(InputPartition):
    """Records of a file from ``entry`` up to ``limit``; without ``limit``, up to the first corrupt one."""

    location: str
    entry: int
    limit: int | None


class PcapReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.folder, self.ranges = options.get("path"), options.get("ranges")

    def partitions(self) -> list[InputPartition]:
        if self.ranges:
            import pyarrow.parquet as pq

            filesystem, path = pcap_files.resolve(self.ranges)
            table = pq.read_table(path, filesystem=filesystem, columns=["location", "entry", "limit"])
            return [RecordRange(*row.values()) for row in table.to_pylist()]
        return [RecordRange(location, PCAP_HEADER_BYTES, None) for location, size in list_files(self.folder) if size > PCAP_HEADER_BYTES]

    def read(self, partition: RecordRange) -> Iterator[pa.RecordBatch]:
        limit = partition.limit
        if limit is None:
            limit = pcap_files.scan_limit(partition.location)
        for rows in pcap_files.read_records(partition.location, partition.entry, limit):
            offset, seconds, micros, incl, orig, frame = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([partition.location] * len(rows), pa.string()), pa.array(offset, pa.int64()),
                    pa.array([s * 1_000_000 + m for s, m in zip(seconds, micros)], pa.timestamp("us", "UTC")),
                    pa.array(incl, pa.int32()), pa.array(orig, pa.int64()), pa.array(frame, pa.binary()),
                ],
                ["path", "offset", "ts", "incl_len", "orig_len", "frame"],
            )


class PcapDataSource(DataSource):
    """Records of classic pcap files; files of other formats give no rows."""

    @classmethod
    def name(cls) -> str:
        return "pcap"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return PcapReader(dict(self.options))


def read_pcap(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of all pcap files under ``folder``, read as ranges of ``split_bytes``: ``path, offset, ts, incl_len, orig_len, frame``."""
    spark.dataSource.register(PcapDataSource)
    listed = spark.createDataFrame([(location,) for location, size in list_files(folder) if size], "location string")
    files = listed.select(F.xxhash64("location").alias("file_id"), F.col("location").alias("path"), "location")
    ranges = scratch_path(spark, "record_ranges")
    pcap_files.record_ranges(files, split_bytes).select("location", "entry", "limit").write.parquet(ranges)
    return spark.read.format("pcap").option("ranges", ranges).load()
