"""Restored streams hold every byte once, whatever way it was cut, mixed and sent again."""

from __future__ import annotations

import random

import pyarrow as pa

from packetlens.operators.tcp_streams import match_streams, packed_pieces, restore_streams
from packetlens.plans.detection import compiled_rules

SEGMENT = "c int, seq bigint, data binary"


def _segments(dice: random.Random, start: int, stream: bytes, lost: range) -> list[tuple[int, bytes]]:
    """Random pieces that cover the stream but for the places ``lost``; all made up."""
    out = []
    for _ in range(3):
        at = 0
        while at < len(stream):
            end = min(at + dice.randint(1, 40), len(stream))
            for a, b in ((at, min(end, lost.start)), (max(at, lost.stop), end)):
                if a < b:
                    out += [((start + a) % 2**32, stream[a:b])] * dice.randint(1, 3)
            at = end
    dice.shuffle(out)
    return out


def test_runs_cover_the_stream(spark):
    dice = random.Random(8)
    cases = {1: (5, 700, range(0, 0)), 2: (2**32 - 300, 700, range(0, 0)), 3: (2**32 - 10, 500, range(200, 201)), 4: (0, 1, range(0, 0)), 5: (64, 640, range(64, 128))}
    streams = {c: bytes(dice.randrange(256) for _ in range(n)) for c, (_, n, _) in cases.items()}
    rows = [(c, seq, bytearray(data)) for c, (start, _, lost) in cases.items() for seq, data in _segments(dice, start, streams[c], lost)]
    rows += [(1, None, bytearray(b"x")), (1, 9, None), (1, 9, bytearray())]
    overlap = 9
    runs = restore_streams(spark.createDataFrame(rows, SEGMENT), ["c"], overlap, 64).collect()
    found: dict[int, set[bytes]] = {c: set() for c in cases}
    for r in runs:
        start, n, lost = cases[r.c]
        place = (r.block * 64 + r.at - start) % 2**32
        assert bytes(r.payload) == streams[r.c][place : place + len(r.payload)] and len(r.payload) <= 64 + overlap
        assert not set(range(place, place + len(r.payload))) & set(lost)
        found[r.c] |= {i for i in range(place, place + len(r.payload) - overlap)}
    for c, (_, n, lost) in cases.items():
        expected = {i for i in range(n - overlap) if not set(range(i, i + overlap + 1)) & set(lost)}
        assert expected == found[c]


def test_signatures_across_segments(spark):
    row = lambda offset, seq, data: (1, offset, "10.0.0.1", 7, "10.0.0.2", 80, seq, bytearray(data))
    segments = [row(24, 2, b"lantern"), row(24, 2**32 - 3, b"blue "), row(90, 0, b"blue "), row(90, 6, b"lantern"), row(200, 0, b"")]
    frame = spark.createDataFrame(segments, "file_id bigint, offset bigint, src_ip string, src_port int, dst_ip string, dst_port int, seq bigint, data binary")
    lines = ['alert tcp any any -> any 80 (content:"blue lantern"; sid:1;)', 'alert tcp any any -> any any (content:""; sid:2;)', 'alert udp any any -> any any (content:"blue"; sid:3;)', 'alert tcp any 8 -> any any (content:"blue"; sid:4;)']
    rules = compiled_rules(spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "feed string, line_no int, value string"))
    assert sorted((r.offset, r.sid) for r in match_streams(frame, rules).collect()) == [(24, "1"), (24, "2"), (90, "2")]
    assert match_streams(frame.limit(0), rules).count() == 0


def test_small_segments_are_sent_on_together():
    pieces = [{"c": c, "block": 0, "at": at, "size": 2, "data": b"%02d" % at} for at in range(0, 40, 2) for c in (1, 2, 1)]
    packs = [row for batch in packed_pieces(["c", "block"])([pa.RecordBatch.from_pylist(pieces)]) for row in batch.to_pylist()]
    every = {"at": list(range(0, 40, 2)), "size": [2] * 20, "data": b"".join(b"%02d" % at for at in range(0, 40, 2))}
    assert sorted(packs, key=lambda row: row["c"]) == [{"c": c, "block": 0, **every} for c in (1, 2)]


def test_bytes_of_the_segment_that_begins_earlier_count(spark):
    rows = [(1, 0, bytearray(b"aaaa")), (1, 4, bytearray(b"bbbb")), (1, 2, bytearray(b"cccc")), (1, 2, bytearray(b"dddd"))]
    assert [bytes(r.payload) for r in restore_streams(spark.createDataFrame(rows, SEGMENT), ["c"], 0).collect()] == [b"aaaaccbb"]
