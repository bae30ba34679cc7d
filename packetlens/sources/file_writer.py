"""Writing whole files, such as captures and rule files, from rows that hold their pieces."""

from __future__ import annotations

import sys
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.pcap_files import resolve

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the tasks, so executors need only pyarrow.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def uint32_le(number: Column) -> Column:
    """Four bytes of an unsigned number, the lowest first."""
    digits = F.lpad(F.hex(number.cast("bigint")), 8, "0")
    return F.unhex(F.concat(*[F.substring(digits, i, 2) for i in (7, 5, 3, 1)]))


def record_bytes(frame: Column) -> Column:
    """A capture record as in a pcap file: its four header fields, then ``frame``."""
    return F.concat(*[uint32_le(F.col(c)) for c in ("ts_sec", "ts_usec", "incl_len", "orig_len")], frame)


def _writer(folder: str):
    def run(batches):
        filesystem, base = resolve(folder)
        filesystem.create_dir(base, recursive=True)
        name = stream = draft = None
        size, done = 0, []

        def finish():
            # The file gets its name when it is whole, so a task that is lost or
            # runs twice leaves no part of a file under it.
            if stream:
                stream.close()
                filesystem.move(draft, f"{base}/{name}")
                done.append((name, size))

        for batch in batches:
            for file, content in zip(batch.column("file").to_pylist(), batch.column("content")):
                if file != name:
                    finish()
                    name, draft, size = file, f"{base}/.{file}.{uuid.uuid4().hex}", 0
                    stream = filesystem.open_output_stream(draft)
                piece = content.as_buffer()
                if piece is not None:
                    stream.write(piece)
                    size += piece.size
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.string()), pa.array([s for _, s in done], pa.int64())], ["file", "size"])

    return run


def write_files(pieces: DataFrame, folder: str) -> DataFrame:
    """Write one file per distinct ``file`` name, its ``content`` (binary) in order of ``position``.

    Returns ``file, size``.  Each file is written by one task as a stream, so it
    may be larger than memory; files are spread over tasks.  A file of that name
    is replaced.
    """
    ordered = pieces.select("file", "position", "content").repartition("file").sortWithinPartitions("file", "position")
    return cut_lineage(ordered.select("file", "content").mapInArrow(_writer(folder), "file string, size bigint"))
