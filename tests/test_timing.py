"""Capture-time steps: segmented lag equals a plain per-file ordering."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from packetlens.operators.timing import capture_gaps, record_steps


def _frames(spark):
    # Made-up records: one busy file spread over many small segments (some
    # empty), a file with a single record, and times that step back and jump.
    rng = random.Random(4)
    base = dt.datetime(2026, 3, 2)
    rows, t = [], 0.0
    offset = 24
    for i in range(300):
        offset += rng.choice([40, 60, 900])
        t += rng.choice([0.5, 1.0, -20.0, 7200.0, 0.0]) if i % 13 == 0 else 0.25
        rows.append((1, offset, base + dt.timedelta(seconds=t)))
    rows.append((2, 24, base))
    for i in range(20):
        rows.append((3, 24 + 100 * i, base + dt.timedelta(seconds=(-1) ** i * i)))
    return spark.createDataFrame(rows, "file_id long, offset long, ts timestamp"), rows


def _expected_steps(rows):
    pdf = pd.DataFrame(rows, columns=["file_id", "offset", "ts"]).sort_values(["file_id", "offset"])
    pdf["prev_offset"] = pdf.groupby("file_id")["offset"].shift()
    pdf["prev_ts"] = pdf.groupby("file_id")["ts"].shift()
    return {
        (r.file_id, r.offset): (None if pd.isna(r.prev_offset) else int(r.prev_offset), None if pd.isna(r.prev_ts) else r.prev_ts)
        for r in pdf.itertuples(index=False)
    }


def test_segmented_lag_equals_plain_order(spark):
    frames, rows = _frames(spark)
    expected = _expected_steps(rows)
    for segment_bytes in (100, 1000, 1 << 30):
        got = {(r.file_id, r.offset): (r.prev_offset, r.prev_ts) for r in record_steps(frames, segment_bytes).collect()}
        assert got.keys() == expected.keys()
        for key, (prev_offset, prev_ts) in expected.items():
            assert got[key][0] == prev_offset
            assert (got[key][1] is None) == (prev_ts is None)
            if prev_ts is not None:
                assert pd.Timestamp(got[key][1]) == pd.Timestamp(prev_ts)


def test_gaps_are_steps_back_and_long_jumps(spark):
    frames, rows = _frames(spark)
    gaps = capture_gaps(frames, jump_seconds=3600, segment_bytes=500).collect()
    assert {g.kind for g in gaps} == {"back", "jump"}
    for g in gaps:
        assert (g.kind == "back") == (g.step_seconds < 0)
        assert g.kind == "back" or g.step_seconds > 3600
    expected = _expected_steps(rows)
    back = sum(
        1 for (f, o), (p, pt) in expected.items() if pt is not None and dict(((r[0], r[1]), r[2]) for r in rows)[(f, o)] < pt
    )
    assert sum(1 for g in gaps if g.kind == "back") == back
