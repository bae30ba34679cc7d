"""Byte-range reading of built pcap files equals a sequential read at every split size."""

from __future__ import annotations

import random
import struct

import pytest
from frames import CLASSIC_HEADER, tcp_frame

from packetlens.sources.pcap_files import scan_pcap_files


def _record(ts: int, frame: bytes, incl: int | None = None, orig: int | None = None) -> bytes:
    incl = len(frame) if incl is None else incl
    return struct.pack("<IIII", ts, 0, incl, len(frame) if orig is None else orig) + frame


def _sequential(data: bytes) -> list[tuple[int, int, bytes]]:
    """Plain reader: records from byte 24 until one is corrupt or runs past the end."""
    if len(data) < 24 or data[:4].hex() != "d4c3b2a1":
        return []
    out, o = [], 24
    while o + 16 <= len(data):
        _, _, incl, _ = struct.unpack_from("<IIII", data, o)
        if incl < 1 or incl > 524288 or o + 16 + incl > len(data):
            break
        out.append((o, incl, data[o + 16:o + 16 + incl]))
        o += 16 + incl
    return out


def _files(tmp_path):
    rng = random.Random(5)
    files = {}
    # Many records whose payloads hold capture-like bytes, to mislead resynchronisation.
    body = b""
    for i in range(400):
        payload = bytes(rng.getrandbits(8) for _ in range(rng.randint(0, 700)))
        if i % 7 == 0:
            payload = _record(1, b"x" * 40) + payload
        body += _record(1772409600 + i, tcp_frame("10.0.0.1", 1000 + i, "10.0.0.2", 80, payload))
    files[1] = CLASSIC_HEADER + body
    # A corrupt record in the middle: impossible length, records listed after it.
    files[2] = CLASSIC_HEADER + body[:5000] + struct.pack("<IIII", 1, 0, 0, 0) + body[:9000]
    # The last record cut off.
    files[3] = CLASSIC_HEADER + body[:20000] + _record(5, b"y" * 100, incl=300)
    files[4] = CLASSIC_HEADER  # header only
    files[5] = bytes.fromhex("0a0d0d0a") + body[:3000]  # not classic pcap
    files[6] = b""  # empty
    files[7] = CLASSIC_HEADER + _record(1, b"z" * 20000) + _record(2, b"w" * 10)  # records longer than a range
    listing = []
    for file_id, data in files.items():
        path = tmp_path / f"{file_id}.pcap"
        path.write_bytes(data)
        listing.append((file_id, f"/made/up/{file_id}.pcap", str(path)))
    return files, listing


@pytest.mark.parametrize("split_size", [4096, 10007, 65536, 1 << 40])
def test_split_reads_equal_sequential_read(spark, tmp_path, split_size):
    files, listing = _files(tmp_path)
    expected = sorted((fid, o, incl, data) for fid, d in files.items() for o, incl, data in _sequential(d))
    df = spark.createDataFrame(listing, "file_id bigint, path string, location string")
    got = sorted((r.file_id, r.offset, r.incl_len, bytes(r.frame)) for r in scan_pcap_files(df, split_size).collect())
    assert got == expected
    assert {fid for fid, *_ in got} == {1, 2, 3, 7}


def test_split_size_must_be_reasonable(spark, tmp_path):
    _, listing = _files(tmp_path)
    with pytest.raises(ValueError):
        scan_pcap_files(spark.createDataFrame(listing, "file_id bigint, path string, location string"), 100)


def test_guessed_entries_skip_chains_read_four_bytes_early(tmp_path):
    """Captured length equal to wire length lets a read 4 bytes early chain along; times expose it."""
    import pandas as pd

    from packetlens.sources.pcap_files import _boundaries

    rng = random.Random(9)
    data, starts, ts = bytearray(CLASSIC_HEADER), [], 1_772_000_000
    for _ in range(600):
        frame = bytes(rng.getrandbits(8) for _ in range(rng.randint(40, 400)))
        ts += rng.randint(0, 3)
        starts.append(len(data))
        data += struct.pack("<IIII", ts, rng.randrange(1_000_000), len(frame), len(frame)) + frame
    path = tmp_path / "same_lengths.pcap"
    path.write_bytes(bytes(data))
    split = 8192
    n = (len(data) + split - 1) // split
    ranges = pd.DataFrame(
        {"file_id": [1] * n, "split_no": list(range(n)), "location": [str(path)] * n, "size": [len(data)] * n}
    )
    got = next(_boundaries(split)([ranges]))
    for r in got.itertuples(index=False):
        if r.split_no == 0:
            continue
        lo, hi = r.split_no * split, min((r.split_no + 1) * split, len(data))
        expected = next((s for s in starts if lo <= s < hi), None)
        if expected is not None and expected + 8 * 460 < len(data):
            assert r.entry == expected
