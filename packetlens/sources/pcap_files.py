"""Reading classic pcap files as parallel byte ranges.

A pcap file is a 24-byte header followed by records, each a 16-byte header
(``ts_sec, ts_usec, incl_len, orig_len``, little-endian unsigned 32-bit)
and ``incl_len`` bytes of frame.  Records carry no sync marker, so a task
that starts reading in the middle of a file cannot be sure where the next
record begins.  The reader therefore works in three Spark jobs over a small
table of ranges (one row per ``split_size`` bytes of each file):

1. *boundary pass* (``mapInPandas``, one range per row): each range finds
   its first plausible record start by trying offsets until a chain of valid
   record headers runs past the end of the range; it reports that *entry*
   and where the chain leaves the range (*exit*).  Range 0 starts at byte 24.
2. *verification* (``groupBy(file_id).applyInPandas`` over the range rows of
   one file): the true entry of a range is where the chain of the ranges
   before it leaves off.  Ranges whose guessed entry agrees are confirmed;
   the first range of a file that disagrees is walked again from the true
   position (a *forced* walk, which also detects a corrupt record).  This
   repeats until every range is confirmed; each round confirms at least one
   more range of each unfinished file, and normally one round suffices.
3. *record pass* (``mapInPandas``): every confirmed range emits the records
   whose header starts inside it, up to the file's first corrupt record (an
   impossible captured length, or a record running past the end of the file).

A record belongs to the range in which its header starts, so no record is
lost or doubled at a border, and the result does not depend on the split
size.  Only the range table (one row per range) is shuffled; frame bytes go
straight from storage into the output rows.  Files whose header is not
classic little-endian microsecond pcap give no rows.

Files are opened with ``pyarrow.fs``, so locations may be local paths or any
URI that Arrow supports (``hdfs://``, ``s3://``, ...) on the executors.
"""

from __future__ import annotations

import io
import re
import struct
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, LongType, StringType, StructField, StructType

from packetlens.session import cut_lineage
from packetlens.sources.captures import (
    CLASSIC_PCAP_MAGIC,
    FRAME_COLUMNS,
    MAX_RECORD_BYTES,
    PCAP_HEADER_BYTES,
    RECORD_HEADER_BYTES,
    capture_time,
)

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the tasks, so executors need only pyarrow and pandas.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SPLIT_BYTES = 4096
PIECE_BYTES = 16 << 20  # frame bytes that a task hands on at once
READ_AHEAD = 1 << 20
HEADERS_AHEAD = 1 << 16  # the same where only record headers are read
MIN_CHAIN = 8  # record headers a guessed entry must chain through
MAX_TIME_STEP = 86400  # seconds between consecutive records of a guessed chain
_HEADER = "<IIII"  # ts_sec, ts_usec, incl_len, orig_len

FILE_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("location", StringType()),
        StructField("size", LongType()),
        StructField("readable", BooleanType()),
    ]
)

BOUNDARY_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("split_no", LongType()),
        StructField("entry", LongType()),
        StructField("exit", LongType()),
        StructField("stop", LongType()),
    ]
)

VERDICT_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("split_no", LongType()),
        StructField("state", StringType()),
        StructField("entry", LongType()),
    ]
)

RECORD_SCHEMA = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("offset", LongType()),
        StructField("ts_sec", LongType()),
        StructField("ts_usec", LongType()),
        StructField("incl_len", LongType()),
        StructField("orig_len", LongType()),
        StructField("frame", BinaryType()),
    ]
)


def resolve(location: str):
    """File system and path of a local path, or of a URI as Spark or Arrow writes it."""
    from pyarrow import fs

    location = re.sub(r"^file:/+", "/", re.sub(r"^s3[an]://", "s3://", location))
    if "://" in location:
        return fs.FileSystem.from_uri(location)
    return fs.LocalFileSystem(), location


def _open(location: str):
    filesystem, path = resolve(location)
    return filesystem.open_input_file(path)


def _read(location: str, start: int, length: int) -> bytes:
    if length <= 0:
        return b""
    with _open(location) as f:
        return bytes(f.read_at(length, start))


def read_headers(files: DataFrame) -> DataFrame:
    """``files`` (``file_id, path, size``) with ``header``, the first 24 bytes of each file or fewer."""

    def read(batches):
        for pdf in batches:
            yield pdf.assign(header=[_read(path, 0, min(size, PCAP_HEADER_BYTES)) for path, size in zip(pdf["path"], pdf["size"])])

    return files.select("file_id", "path", "size").mapInPandas(read, "file_id bigint, path string, size bigint, header binary")


def _probe_files(batches):
    """Size and header check of each listed file."""
    for pdf in batches:
        sizes, readable = [], []
        for loc in pdf["location"]:
            with _open(loc) as f:
                size = f.size()
                head = bytes(f.read_at(min(size, PCAP_HEADER_BYTES), 0))
            sizes.append(size)
            readable.append(len(head) == PCAP_HEADER_BYTES and head[:4].hex() == CLASSIC_PCAP_MAGIC)
        yield pd.DataFrame(
            {
                "file_id": pdf["file_id"].astype("int64"),
                "path": pdf["path"],
                "location": pdf["location"],
                "size": pd.Series(sizes, dtype="int64"),
                "readable": pd.Series(readable, dtype="bool"),
            }
        )


def _walk(buf: bytes, base: int, entry: int, end: int, size: int, strict: bool):
    """Follow record headers from ``entry`` while they start before ``end``.

    ``buf`` holds the file bytes from offset ``base`` on (at least up to
    ``end + 16`` or the end of the file).  Returns ``(exit, stop)``: the first
    record start at or past ``end``, or the offset of a corrupt record.  With
    ``strict`` (guessing an entry) a corrupt record or an implausible header
    rejects the chain: ``(None, None)``.
    """
    o = entry
    while o < end:
        if o + RECORD_HEADER_BYTES > size:
            return (None, None) if strict else (None, o)
        _, _, incl, orig = struct.unpack_from(_HEADER, buf, o - base)
        if incl < 1 or incl > MAX_RECORD_BYTES or o + RECORD_HEADER_BYTES + incl > size:
            return (None, None) if strict else (None, o)
        if strict and orig < incl:
            return None, None
        o += RECORD_HEADER_BYTES + incl
    return o, None


def _guess_chain(f, buf: bytes, base: int, entry: int, end: int, size: int) -> int | None:
    """Exit of a plausible record chain from ``entry``, or None.

    The chain must run past ``end`` and hold at least ``MIN_CHAIN`` record
    headers (or reach the end of the file), and consecutive capture times
    may differ by at most ``MAX_TIME_STEP`` seconds.  One misaligned header
    often reads as a large captured length that jumps past the range in one
    step; and a chain read 4 bytes early advances in step with the true one
    whenever captured and wire lengths are equal, but its seconds are the
    true microsecond fields, which jump about.  Headers beyond ``buf`` are
    read from ``f``.  Only a guess: the verification pass checks every entry
    against the chain before it.
    """
    o, n, exit_, last_ts = entry, 0, None, None
    while o < size and (o < end or n < MIN_CHAIN):
        if o + RECORD_HEADER_BYTES > size:
            return None
        at = o - base
        head = buf[at:at + RECORD_HEADER_BYTES]
        if len(head) < RECORD_HEADER_BYTES:
            head = bytes(f.read_at(RECORD_HEADER_BYTES, o))
        ts, _, incl, orig = struct.unpack(_HEADER, head)
        if incl < 1 or incl > MAX_RECORD_BYTES or orig < incl or o + RECORD_HEADER_BYTES + incl > size:
            return None
        if last_ts is not None and abs(ts - last_ts) > MAX_TIME_STEP:
            return None
        last_ts = ts
        o += RECORD_HEADER_BYTES + incl
        n += 1
        if exit_ is None and o >= end:
            exit_ = o
    return exit_


def _range_bounds(size: int, split_no: int, split_size: int) -> tuple[int, int]:
    start = max(split_no * split_size, PCAP_HEADER_BYTES)
    return start, min((split_no + 1) * split_size, size)


def _boundaries(split_size: int):
    """Boundary pass: guessed entry and exit of each range (range 0 is walked from byte 24)."""

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                start, end = _range_bounds(r.size, r.split_no, split_size)
                entry = exit_ = stop = None
                with _open(r.location) as f:
                    length = min(end + RECORD_HEADER_BYTES, r.size) - start
                    buf = bytes(f.read_at(length, start)) if length > 0 else b""
                    if r.split_no == 0:
                        entry = PCAP_HEADER_BYTES
                        exit_, stop = _walk(buf, start, entry, end, r.size, strict=False)
                    else:
                        # No record is longer, so a start lies within this distance.
                        for c in range(start, min(end, start + RECORD_HEADER_BYTES + MAX_RECORD_BYTES)):
                            e = _guess_chain(f, buf, start, c, end, r.size)
                            if e is not None:
                                entry, exit_ = c, e
                                break
                rows.append((r.file_id, r.split_no, entry, exit_, stop))
            yield pd.DataFrame(rows, columns=["file_id", "split_no", "entry", "exit", "stop"]).astype(
                {"file_id": "int64", "split_no": "int64", "entry": "Int64", "exit": "Int64", "stop": "Int64"}
            )

    return run


def _forced(split_size: int):
    """Walk requested ranges from their true entry; reports exit or the corrupt record."""

    def run(batches):
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                start, end = _range_bounds(r.size, r.split_no, split_size)
                entry = int(r.entry)
                buf = _read(r.location, entry, min(end + RECORD_HEADER_BYTES, r.size) - entry)
                exit_, stop = _walk(buf, entry, entry, end, r.size, strict=False)
                rows.append((r.file_id, r.split_no, entry, exit_, stop))
            yield pd.DataFrame(rows, columns=["file_id", "split_no", "entry", "exit", "stop"]).astype(
                {"file_id": "int64", "split_no": "int64", "entry": "Int64", "exit": "Int64", "stop": "Int64"}
            )

    return run


def _verify(split_size: int):
    """Per file, in range order: confirm guessed entries against the chain so far."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("split_no")
        out = []
        pos, stopped, waiting = PCAP_HEADER_BYTES, False, False
        for r in pdf.itertuples(index=False):
            start, end = _range_bounds(int(r.size), int(r.split_no), split_size)
            if waiting:
                out.append((r.file_id, r.split_no, "pending", None))
            elif stopped or pos >= end:
                out.append((r.file_id, r.split_no, "empty", None))
            elif not pd.isna(r.entry) and int(r.entry) == pos:
                out.append((r.file_id, r.split_no, "confirmed", pos))
                if not pd.isna(r.stop):
                    stopped = True
                else:
                    pos = int(r.exit)
            else:
                out.append((r.file_id, r.split_no, "request", pos))
                waiting = True
        return pd.DataFrame(out, columns=["file_id", "split_no", "state", "entry"]).astype(
            {"file_id": "int64", "split_no": "int64", "entry": "Int64"}
        )

    return run


def read_records(location: str, start: int, limit: int):
    """Records of a file whose headers start from ``start`` on and before ``limit``, in lists of bounded size.

    Each is ``(offset, ts_sec, ts_usec, incl_len, orig_len, frame)``.  ``start``
    has to be the start of a record, and all records before ``limit`` whole.
    """
    at, rows, held = start, [], 0
    with io.BufferedReader(_open(location), READ_AHEAD) as f:
        f.seek(at)
        while at < limit:
            ts_sec, ts_usec, incl, orig = struct.unpack(_HEADER, f.read(RECORD_HEADER_BYTES))
            rows.append((at, ts_sec, ts_usec, incl, orig, f.read(incl)))
            at, held = at + RECORD_HEADER_BYTES + incl, held + incl
            if held >= PIECE_BYTES:
                yield rows
                rows, held = [], 0
    yield rows


def scan_limit(location: str) -> int:
    """Where the records of a file end: at its first corrupt record or its end; 0 for other formats."""
    with io.BufferedReader(_open(location), HEADERS_AHEAD) as f:
        size = f.seek(0, io.SEEK_END)
        f.seek(0)
        if f.read(PCAP_HEADER_BYTES)[:4].hex() != CLASSIC_PCAP_MAGIC:
            return 0
        at = PCAP_HEADER_BYTES
        while at + RECORD_HEADER_BYTES <= size:
            f.seek(at + 8)
            incl = struct.unpack("<I", f.read(4))[0]
            if not 1 <= incl <= MAX_RECORD_BYTES or at + RECORD_HEADER_BYTES + incl > size:
                break
            at += RECORD_HEADER_BYTES + incl
        return at


def _records(batches):
    """Record pass: the records whose header starts in each confirmed range."""
    numbers = ["file_id", "offset", "ts_sec", "ts_usec", "incl_len", "orig_len"]
    for r in (row for pdf in batches for row in pdf.itertuples(index=False)):
        for rows in read_records(r.location, int(r.entry), int(r.limit)):
            yield pd.DataFrame([(r.file_id, r.path, *row) for row in rows], columns=RECORD_SCHEMA.names).astype({n: "int64" for n in numbers})


def _counts(batches):
    """Records of each confirmed range and, where a file stops early, the reason; frames are passed over."""
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            at, packets, reason = int(r.entry), 0, None
            with io.BufferedReader(_open(r.location), HEADERS_AHEAD) as f:
                while at < int(r.limit):
                    f.seek(at + 8)
                    at += RECORD_HEADER_BYTES + struct.unpack("<I", f.read(4))[0]
                    packets += 1
                if r.stopped:
                    f.seek(at + 8)
                    length = f.read(4)
                    bad = at + RECORD_HEADER_BYTES <= r.size and not 1 <= struct.unpack("<I", length)[0] <= MAX_RECORD_BYTES
                    reason = "bad_length" if bad else "cut_off"
            rows.append((r.file_id, packets, at if r.stopped else None, reason))
        yield pd.DataFrame(rows, columns=["file_id", "packets", "stop_offset", "stop_reason"]).astype({"file_id": "int64", "packets": "int64", "stop_offset": "Int64"})


def file_ranges(files: DataFrame, split_size: int) -> DataFrame:
    """One row per byte range of each readable file."""
    n = F.greatest(F.ceil(F.col("size") / F.lit(split_size)), F.lit(1)).cast("long")
    return files.filter("readable").withColumn("split_no", F.explode(F.sequence(F.lit(0).cast("long"), n - 1)))


def spread_ranges(ranges: DataFrame) -> DataFrame:
    """Spread range rows over tasks by a hash of the range.

    A range row is a few bytes but stands for reading up to a split of file
    bytes, so the rows are spread by an explicit partition count, which
    adaptive execution leaves as it is (it would merge such small shuffle
    partitions into one task).
    """
    parts = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, "file_id", "split_no")


def record_ranges(files: DataFrame, split_size: int) -> DataFrame:
    """Byte ranges that hold all records of the listed pcap files, each about ``split_size`` bytes.

    ``files`` lists ``file_id, path, location`` (``location`` is where the bytes
    are).  Adds ``size``, ``entry`` (the first record's offset), ``limit`` (no
    record of the range starts there or later) and ``stopped``, which says that
    the file has a corrupt record at ``limit``, where its scan ends.
    """
    if split_size < MIN_SPLIT_BYTES:
        raise ValueError(f"split size must be at least {MIN_SPLIT_BYTES} bytes")
    listing = files.select("file_id", "path", "location").dropDuplicates(["file_id"])
    probed = cut_lineage(listing.mapInPandas(_probe_files, FILE_SCHEMA))
    ranges = cut_lineage(file_ranges(probed, split_size))

    bounds = cut_lineage(spread_ranges(ranges).mapInPandas(_boundaries(split_size), BOUNDARY_SCHEMA))
    while True:
        with_size = bounds.join(ranges.select("file_id", "split_no", "size"), ["file_id", "split_no"])
        verdicts = cut_lineage(with_size.groupBy("file_id").applyInPandas(_verify(split_size), VERDICT_SCHEMA))
        requests = verdicts.filter(F.col("state") == "request")
        if requests.isEmpty():
            break
        redo = spread_ranges(
            requests.select("file_id", "split_no", "entry")
            .join(ranges.select("file_id", "split_no", "location", "size"), ["file_id", "split_no"])
        ).mapInPandas(_forced(split_size), BOUNDARY_SCHEMA)
        bounds = cut_lineage(
            bounds.join(requests.select("file_id", "split_no"), ["file_id", "split_no"], "left_anti").unionByName(redo)
        )

    confirmed = verdicts.filter(F.col("state") == "confirmed").select("file_id", "split_no", "entry")
    work = confirmed.join(bounds.select("file_id", "split_no", "exit", "stop"), ["file_id", "split_no"]).join(
        ranges.select("file_id", "split_no", "path", "location", "size"), ["file_id", "split_no"]
    )
    limit = F.coalesce("stop", "exit").alias("limit")
    return work.select("file_id", "split_no", "path", "location", "size", "entry", limit, F.col("stop").isNotNull().alias("stopped"))


def count_records(ranges: DataFrame) -> DataFrame:
    """Per file of ``record_ranges``: ``file_id, packets, stop_offset, stop_reason``.

    The last two are null where no corrupt record ends the scan; the reason is
    ``bad_length`` or ``cut_off``.
    """
    counted = spread_ranges(ranges).mapInPandas(_counts, "file_id bigint, packets bigint, stop_offset bigint, stop_reason string")
    return counted.groupBy("file_id").agg(F.sum("packets").alias("packets"), F.max("stop_offset").alias("stop_offset"), F.max("stop_reason").alias("stop_reason"))


def scan_pcap_files(files: DataFrame, split_size: int) -> DataFrame:
    """Records of the listed pcap files, read as byte ranges of ``split_size`` bytes.

    ``files`` is as for :func:`record_ranges`; ``path`` is carried into the
    output.  Returns the columns of the record scan: ``file_id, path, offset,
    ts, incl_len, orig_len, frame``.
    """
    records = spread_ranges(record_ranges(files, split_size)).mapInPandas(_records, RECORD_SCHEMA)
    return records.select(
        "file_id",
        "path",
        "offset",
        capture_time(F.col("ts_sec"), F.col("ts_usec")).alias("ts"),
        F.col("incl_len").cast("int").alias("incl_len"),
        F.col("orig_len").cast("long").alias("orig_len"),
        "frame",
    ).select(*FRAME_COLUMNS)
