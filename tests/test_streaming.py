"""Streaming packet count and detection over delivered record files, across restarts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from frames import CLASSIC_HEADER, tcp_frame
from pyspark.sql import functions as F

from packetlens.streaming import detection as streaming
from packetlens.streaming import keyed_tables

CAT_SCHEMA = "file_id bigint, path string, sensor string, received timestamp, size bigint, header binary"
REC_SCHEMA = "file_id bigint, sensor string, rec_offset bigint, ts_sec bigint, ts_usec bigint, incl_len bigint, orig_len bigint, data binary"
RULE_SCHEMA = "feed string, line_no int, value string"
WHEN = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _inputs(spark):
    hit = tcp_frame("10.0.0.1", 4000, "10.0.0.2", 80, b"GET /made-up-attack HTTP/1.1")
    miss = tcp_frame("10.0.0.1", 4001, "10.0.0.2", 80, b"nothing to see")
    catalogue = spark.createDataFrame(
        [(1, "/c/1", "s", WHEN, 1, bytearray(CLASSIC_HEADER)), (2, "/c/2", "s", WHEN, 1, bytearray(CLASSIC_HEADER)), (3, "/c/3", "s", WHEN, 1, bytearray(b"\x0a\x0d\x0d\x0a" + bytes(20)))],
        CAT_SCHEMA,
    )
    rules = spark.createDataFrame([("r", 1, 'alert tcp any any -> any 80 (content:"attack"; sid:1;)')], RULE_SCHEMA)

    def rec(file_id, offset, frame, incl=None):
        return (file_id, "s", offset, 1772409600, 0, len(frame) if incl is None else incl, len(frame), bytearray(frame))

    # Deliveries: file 2's corrupt record (offset 300) arrives after its later records.
    deliveries = [
        [rec(1, 24, hit), rec(1, 200, miss), rec(2, 24, hit), rec(2, 400, hit)],
        [rec(1, 24, hit), rec(1, 300, hit), rec(3, 24, hit)],  # one redelivery, one unreadable file
        [rec(2, 300, b"", incl=0), rec(2, 100, hit)],
    ]
    return catalogue, rules, deliveries


def _run(spark, tmp_path, start, read, deliver=lambda deliveries: deliveries):
    catalogue, rules, deliveries = _inputs(spark)
    deliveries = deliver(deliveries)
    base = tmp_path / uuid.uuid4().hex
    source, out, checkpoint = str(base / "source"), str(base / "out"), str(base / "checkpoint")
    results = []
    for rows in deliveries:
        spark.createDataFrame(rows, REC_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(REC_SCHEMA).parquet(source)
        start(stream, catalogue, rules, out, checkpoint).awaitTermination()
        results.append(read(spark, out))
    return results


def test_packet_count_survives_restarts(spark, tmp_path):
    results = _run(
        spark,
        tmp_path,
        lambda s, c, r, out, cp: streaming.start_packet_count(s, c, out, cp),
        lambda spark, out: streaming.read_packet_count(spark, out).first().packets,
    )
    # 4 records; then file 1 gains 300 (its 24 is a copy); then file 2 stops at 300, gaining 100, losing 400.
    assert results == [4, 5, 5]


def test_stored_keys_are_read_once_a_batch(spark, tmp_path, monkeypatch):
    catalogue, _, deliveries = _inputs(spark)
    read = spark.sparkContext.accumulator(0)

    def counted(offset):
        read.add(1)
        return offset

    touched = streaming._touched
    monkeypatch.setattr(streaming, "_touched", lambda *args: touched(*args).withColumn("offset", F.udf(counted, "bigint")("offset")))
    streaming.packet_count_batch(catalogue, str(tmp_path))(spark.createDataFrame(deliveries[0] + deliveries[2], REC_SCHEMA), 0)
    assert read.value == 6
    assert streaming.read_packet_count(spark, str(tmp_path)).first().packets == 4


def test_packet_count_of_copies_that_differ(spark, tmp_path):
    catalogue, _, _ = _inputs(spark)

    def rec(file_id, offset, incl):
        return (file_id, "s", offset, 1772409600, 0, incl, 4, bytearray(4))

    # Made up for this test: copies without a length, and an intact copy of a corrupt record.
    batches = [[rec(1, 24, 4), rec(1, 24, 4), rec(1, 90, None), rec(2, 24, 4), rec(2, 90, 4)], [rec(1, 90, 4), rec(2, 90, 0), rec(2, 160, 4)]]
    handle, counts = streaming.packet_count_batch(catalogue, str(tmp_path)), []
    for batch_id, rows in enumerate(batches):
        handle(spark.createDataFrame(rows, REC_SCHEMA), batch_id)
        counts.append(streaming.read_packet_count(spark, str(tmp_path)).first().packets)
    assert counts == [4, 3]


def test_detection_counts_update_in_place(spark, tmp_path):
    results = _run(
        spark,
        tmp_path,
        lambda s, c, r, out, cp: streaming.start_detection(s, c, r, out, cp),
        lambda spark, out: [tuple(x) for x in streaming.read_detection_counts(spark, out).collect()],
    )
    key = ("1", "10.0.0.1", "any", "10.0.0.2", "80")
    assert results == [[key + (3,)], [key + (4,)], [key + (4,)]]


def test_batches_without_hits_do_not_stop_detection(spark, tmp_path):
    quiet = lambda d: [[d[0][1]], [], d[0], [d[0][1]]]  # one miss, no rows, three hits, a redelivered miss
    results = _run(
        spark,
        tmp_path,
        lambda s, c, r, out, cp: streaming.start_detection(s, c, r, out, cp),
        lambda spark, out: sum(x.num_detected for x in streaming.read_detection_counts(spark, out).collect()),
        quiet,
    )
    assert results == [0, 0, 3, 3]


def test_tasks_share_the_files_of_a_batch(spark, tmp_path):
    rows = spark.range(0, 2000, 1, 8).selectExpr("id % 50 AS file_id", "id AS offset")
    _, written = streaming._write_batch_rows(rows, str(tmp_path), 0)
    assert written.count() == 2000
    assert len(written.inputFiles()) == written.select("bucket").distinct().count()


def test_only_buckets_of_touched_files_are_read(spark, tmp_path):
    rows = spark.range(100).selectExpr("id % 50 AS file_id", "id AS offset")
    streaming._write_batch_rows(rows, str(tmp_path), 0)
    root, written = streaming._write_batch_rows(rows.where("file_id = 3"), str(tmp_path), 1)
    other = (written.first().bucket + 1) % streaming.ROW_BUCKETS
    unreadable = tmp_path / "rows" / "batch=0" / f"bucket={other}" / "part-made-up.parquet"
    unreadable.parent.mkdir(exist_ok=True)
    unreadable.write_bytes(b"not a table: made up for this test, to fail when it is read")
    assert sorted(r.offset for r in streaming._touched(spark, root, written).collect()) == [3, 3, 53, 53]


def test_updates_are_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    def counted(k):
        computed.add(1)
        return k

    updates = spark.range(50).select(F.udf(counted, "int")(F.col("id").cast("int")).alias("k"), F.lit(1).alias("n"))
    replaced = spark.range(60).select(F.col("id").cast("int").alias("k"))
    keyed_tables.upsert(spark, str(tmp_path / "t"), 0, updates, ["k"], replaced)
    assert computed.value == 50


def test_replaced_versions_are_not_read(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch in range(3):
        keyed_tables.upsert(spark, path, batch, spark.createDataFrame([(1, batch), (2, batch)], "k int, n int"), ["k"])
    for part in tmp_path.glob("t/v=1.*/part-*.parquet"):
        # Made up for this test, to fail when rows are read: the data is gone, the footer with the schema is whole.
        whole = part.read_bytes()
        footer = int.from_bytes(whole[-8:-4], "little") + 8
        part.write_bytes(bytes(len(whole) - footer) + whole[-footer:])
        part.with_name(f".{part.name}.crc").unlink()
    assert sorted(map(tuple, keyed_tables.read_table(spark, path, ["k"]).collect())) == [(1, 2), (2, 2)]


def test_a_version_counts_once_it_is_whole(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, 1)], "k int, n int")
    keyed_tables.upsert(spark, path, 0, rows, ["k"])
    failing = spark.range(1).select(F.raise_error(F.lit("made up for this test")).cast("int").alias("k"))
    with pytest.raises(Exception, match="made up for this test"):
        keyed_tables.upsert(spark, path, 1, rows.withColumn("n", F.lit(2)), ["k"], failing)
    assert list(keyed_tables.committed_versions(spark, path)) == [0]
    assert [tuple(r) for r in keyed_tables.read_table(spark, path, ["k"]).collect()] == [(1, 1)]


def test_versions_are_found_on_another_file_system(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.versions.link./data", f"file://{tmp_path}")
    for batch in (0, 1):
        keyed_tables.upsert(spark, "viewfs://versions/data/t", batch, spark.createDataFrame([(batch, 1)], "k int, n int"), ["k"])
    assert sorted(r.k for r in keyed_tables.read_table(spark, "viewfs://versions/data/t", ["k"]).collect()) == [0, 1]


def test_versions_hold_changes_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_tables, "WHOLE_EVERY", 4)
    path = str(tmp_path / "t")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "k int, n int")
    state: dict[int, list[int]] = {}
    for batch, (updates, gone) in enumerate([([(1, 1), (2, 1), (2, 2)], []), ([(2, 5)], []), ([], [1]), ([(3, 1)], []), ([(1, 7)], [3]), ([(4, 4)], [4])]):
        replaced = rows(*updates, *[(k, 0) for k in gone])
        for _ in range(2):  # a replayed batch changes nothing
            keyed_tables.upsert(spark, path, batch, rows(*updates), ["k"], replaced)
        state = {k: n for k, n in state.items() if k not in {u[0] for u in updates} | set(gone)}
        for k, n in updates:
            state.setdefault(k, []).append(n)
        assert sorted(map(tuple, keyed_tables.read_table(spark, path, ["k"]).collect())) == sorted((k, n) for k, ns in state.items() for n in ns)
    sizes = [spark.read.parquet(folder).count() for folder in keyed_tables.committed_versions(spark, path).values()]
    assert sizes == [3, 1, 1, 1, 3, 1]
