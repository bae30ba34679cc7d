"""Rule parsing and compilation: header tokens, sid, content bytes and status."""

from __future__ import annotations

from pyspark.sql import functions as F

from packetlens.operators.rules import compile_rules, duplicate_sids
from packetlens.sources.rules import parse_rules, skipped_lines

# Rule lines written for the tests.
LINES = [
    ("a.rules", 1, 'alert tcp $BRANCH_NET any -> 10.9.0.0/16 8123 (content:"blue lantern"; sid:7400011;)'),
    ("a.rules", 2, 'alert tcp any any -> any 6113 (content:"|7E 01 C4|"; sid:7400012; rev:3;)'),
    ("a.rules", 3, "   "),
    ("a.rules", 4, "# alert tcp any any -> any 80 (content:\"x\"; sid:5;)"),
    ("a.rules", 5, '  alert UDP any any -> any 53 (content:"|5e c0 07|tram|99|"; sid:7;)\r'),
    ("a.rules", 6, 'alert tcp any any -> any 80 (content:"|zz|"; sid:8;)'),
    ("a.rules", 7, 'alert tcp any any -> any 80 (msg:"no sid"; content:"x";)'),
    ("a.rules", 8, 'alert icmp any any -> any any (content:"ping"; sid:9;)'),
    ("a.rules", 9, 'alert tcp any any -> any 80 (content:"dup"; sid:7;)'),
    ("b.rules", 1, 'alert tcp 10.0.0.1 any -> any 080 (content:"x"; sid:10;)'),
]


def _compiled(spark):
    lines = spark.createDataFrame(LINES, "feed string, line_no int, value string")
    return lines, compile_rules(parse_rules(lines))


def test_fields_patterns_and_status(spark):
    _, compiled = _compiled(spark)
    rows = {(r.feed, r.line_no): r for r in compiled.select("feed", "line_no", "sid", "protocol", "dst_port", F.hex("pattern").alias("hex"), "status").collect()}
    assert (rows[("a.rules", 1)].sid, rows[("a.rules", 1)].status) == ("7400011", "inert_header")
    r = rows[("a.rules", 2)]
    assert (r.sid, r.protocol, r.dst_port, r.hex, r.status) == ("7400012", "tcp", "6113", "7E01C4", "ok")
    r = rows[("a.rules", 5)]
    assert (r.protocol, r.hex, r.status) == ("udp", "5EC0077472616D99", "ok")
    assert rows[("a.rules", 6)].status == "bad_content"
    assert rows[("a.rules", 7)].status == "no_sid"
    assert rows[("a.rules", 8)].status == "unsupported_protocol"
    assert ("a.rules", 3) not in rows and ("a.rules", 4) not in rows
    assert rows[("b.rules", 1)].status == "inert_header"


def test_skipped_and_duplicates(spark):
    lines, compiled = _compiled(spark)
    assert sorted(tuple(r) for r in skipped_lines(lines).collect()) == [("a.rules", 3), ("a.rules", 4)]
    dups = {r.sid: r.lines for r in duplicate_sids(compiled).collect()}
    assert dups == {"7": 2}


def test_no_line_stops_the_job(spark):
    """Very long contents, and tokens that end in characters which patterns may take for a line end."""
    values = [
        f'alert tcp any any -> any 80 (content:"|{"5e c0 " * 50_000}|"; sid:1;)',
        f'alert tcp any any -> any 80 (content:"{"tram" * 50_000}"; sid:2;)',
        f'alert tcp any any -> any 80 (content:"{"|99|x" * 20_000}"; sid:3;)',
        'alert tcp any any -> any 80\u0085 (content:"x"; sid:4;)',
        'alert tcp 10.0.0.1\u2028 any -> any 80 (content:"x"; sid:5;)',
        f'alert tcp {"[" * 50_000} any -> any {"9" * 50_000} (content:"x"; sid:6;)',
    ]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "feed string, line_no int, value string")
    got = {r.line_no: (r.status, r.pattern_len) for r in compile_rules(parse_rules(lines)).collect()}
    assert got == {0: ("ok", 100_000), 1: ("ok", 200_000), 2: ("ok", 40_000), 3: ("inert_header", 1), 4: ("inert_header", 1), 5: ("inert_header", 1)}
