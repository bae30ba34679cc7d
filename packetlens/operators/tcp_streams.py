"""Restoring TCP byte streams from segments, and matching signatures on them.

A sender cuts its data into segments wherever it likes, sends some again, cut
elsewhere, and the network mixes their order.  A signature spread over two
segments is in neither of them, so streams are restored first.

A stream can be long, and one connection can carry much of the traffic.  Streams
are therefore restored in blocks of their sequence numbers, each with as many
bytes of the next block as a pattern may need, so every match lies whole in a
block.  Sequence numbers count modulo 2**32, and so do the blocks: the start of a
stream need not be known.

Segments may be much smaller than the names of their connection.  Those that a task
reads close to each other are therefore sent on in one row for each block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from packetlens.functions.binary import uint_be_at
from packetlens.operators.decode import ETHERNET_HEADER
from packetlens.operators.detect import JOIN_COLUMNS, match_patterns, rule_side, whole_header_applies

# Ship this module's code with the tasks, so executors need only pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEQUENCE_NUMBERS = 1 << 32
BLOCK_BYTES = 1 << 14  # divides SEQUENCE_NUMBERS

CONNECTION = ["file_id", "offset", "src_ip", "src_port", "dst_ip", "dst_port"]

# Places and sizes of pieces of a block, and their bytes one after the other.
PACKED_PIECES = StructType().add("at", ArrayType(IntegerType())).add("size", ArrayType(IntegerType())).add("data", BinaryType())


def with_sequence_number(packets: DataFrame) -> DataFrame:
    """Add ``seq``, the sequence number of a TCP packet's first payload byte, to IPv4 ``packets`` with their ``frame``."""
    header = uint_be_at("frame", ETHERNET_HEADER, 1).bitwiseAND(15) * 4
    return packets.withColumn("seq", uint_be_at("frame", header.cast("int") + ETHERNET_HEADER + 4, 4))


def packed_pieces(key: list[str]):
    """Put the pieces of a block that lie in one Arrow batch into one row, without copies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.Table.from_batches([batch]).group_by([*key, "at", "size", "data"], use_threads=False).aggregate([]).sort_by("at")
            packs = pieces.group_by(key, use_threads=False).aggregate([(name, "list") for name in PACKED_PIECES.names])
            columns = [packs[name] for name in key] + [packs["at_list"], packs["size_list"], pc.binary_join(packs["data_list"], b"")]
            yield from pa.table(columns, names=[*key, *PACKED_PIECES.names]).to_batches()

    return run


def unbroken_runs(pieces: set[tuple[int, int, bytes]]) -> list[tuple[int, bytes]]:
    """Place and bytes of each run of ``pieces``, which are ``(place, -length, bytes)``; the first in order counts where they overlap."""
    runs, end = [], -1
    for at, _, data in sorted(pieces):
        if at > end:
            runs.append((at, [data]))
        elif at + len(data) > end:
            runs[-1][1].append(data[end - at :])
        end = max(end, at + len(data))
    return [(at, b"".join(parts)) for at, parts in runs]


@F.arrow_udf(ArrayType(StructType().add("at", LongType()).add("payload", BinaryType())))
def joined_runs(blocks: pa.Array) -> pa.Array:
    """The unbroken runs of each block, from its packed pieces."""
    places, payloads, ends = [], [], [0]
    for block in blocks:
        pieces = set()
        for pack in block.values:
            data, begin = pack["data"].as_py(), 0
            for at, size in zip(pack["at"].values.to_pylist(), pack["size"].values.to_pylist()):
                pieces.add((at, -size, data[begin : begin + size]))
                begin += size
        for at, payload in unbroken_runs(pieces):
            places.append(at)
            payloads.append(payload)
        ends.append(len(places))
    runs = pa.StructArray.from_arrays([pa.array(places, pa.int64()), pa.array(payloads, pa.binary())], ["at", "payload"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)


def restore_streams(segments: DataFrame, connection: list[str], overlap: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Unbroken runs of each connection's bytes: ``connection`` columns, ``block, run, at, payload``.

    ``segments`` has the ``connection`` columns, ``seq`` (0 to 2**32 - 1, the number
    of the first byte) and ``data``; they come in any order, and any bytes may come
    again.  A run ends where bytes are missing or a block ends; ``at`` is its first
    byte's place in the block.  The first ``overlap`` bytes of the next block are
    repeated at the end of a block, so every stretch of ``overlap + 1`` bytes lies
    whole in a run.

    Where bytes that came twice differ, the ones of the segment that begins
    earlier count.  Segments without data are passed over, and so are those with
    a null ``seq``.  A connection must send less than 4 GiB, as numbers return.
    """
    end = F.col("seq") + F.octet_length("data")
    first = F.floor((F.col("seq") - overlap) / block_bytes)
    reached = F.sequence(first, F.floor((end - 1) / block_bytes))
    spread = segments.where("octet_length(data) > 0 AND seq IS NOT NULL").select(*connection, "seq", "data", F.explode(reached).alias("no"))
    start = F.col("seq") - F.col("no") * block_bytes
    at = F.greatest(start, F.lit(0))
    length = F.least(start + F.octet_length("data"), F.lit(block_bytes + overlap)) - at
    data = F.col("data").substr((at - start + 1).cast("int"), length.cast("int"))
    block = F.pmod("no", F.lit(SEQUENCE_NUMBERS // block_bytes)).alias("block")
    pieces = spread.where(length > 0).select(*connection, block, at.cast("int").alias("at"), F.octet_length(data).alias("size"), data.alias("data"))

    key = [*connection, "block"]
    packed = StructType([*pieces.select(key).schema.fields, *PACKED_PIECES.fields])
    blocks = pieces.mapInArrow(packed_pieces(key), packed).groupBy(key).agg(F.collect_set(F.struct(*PACKED_PIECES.names)).alias("packs"))
    # Every block has a run, so the outer form adds no row; for the plain one Spark would join the pieces twice.
    found = blocks.select(*key, joined_runs("packs").alias("runs")).select(*key, F.posexplode_outer("runs").alias("run", "found"))
    return found.select(*key, (F.col("run") + 1).cast("bigint").alias("run"), "found.at", "found.payload")


def match_streams(segments: DataFrame, compiled_rules: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per connection and usable TCP rule whose header applies and whose pattern its bytes hold.

    ``segments`` has the columns ``CONNECTION``, ``seq`` and ``data``; a connection
    is named by the capture file and offset of its first packet.  The pattern may
    lie within a segment or across several, but not across missing bytes.
    """
    rules = rule_side(compiled_rules)
    longest = rules.agg(F.max("pattern_len")).first()[0] or 0
    streams = restore_streams(segments, CONNECTION, max(longest - 1, 0), block_bytes).withColumn("protocol", F.lit("tcp"))
    return match_patterns(streams, rules, whole_header_applies()).select(*JOIN_COLUMNS).distinct()
