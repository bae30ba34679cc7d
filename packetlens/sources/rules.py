"""Reading and parsing Snort-style rule lines.

A rule line looks like::

    alert udp any any -> any 6113 (msg:"..."; content:"|7E 01|ping"; sid:7400012;)

Parsing keeps the seven header tokens as written, the signature id (the text
between the first ``sid:`` and the next ``;``, not parsed as a number) and
the first ``content:"..."`` (also inside ``uricontent:``, never a negated
``content:!"..."``; backslashes carry no meaning).  Later contents and other
options are not used by the matcher.

All of it is ``split`` / ``regexp_extract`` over a text column, so parsing a
rule feed is a narrow projection that runs wherever the lines are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters trimmed from both ends of a rule line, and the separators of header tokens.
TRIM_PATTERN = r"^[ \t\r]+|[ \t\r]+$"
TOKEN_SEPARATOR = r"[ \t\n\x0B\f\r]+"
SID_PATTERN = r"(?s)sid:(.*?);"
CONTENT_PATTERN = r'(?s)content:"(.*?)"'

HEADER_FIELDS = ["action", "protocol", "src_ip", "src_port", "direction", "dst_ip", "dst_port"]

PARSED_COLUMNS = ["feed", "line_no", "text", *HEADER_FIELDS, "sid", "content"]


def read_rule_files(spark: SparkSession, path: str) -> DataFrame:
    """Rule lines of the text files under ``path`` as ``feed, line_no, value``.

    ``feed`` is the file's path and ``line_no`` counts from 1.  Each file is read
    whole by one task (``wholetext``) so that line numbers are exact; rule
    files are small compared with captures.
    """
    files = spark.read.option("wholetext", "true").text(path).select(
        F.input_file_name().alias("feed"),
        F.col("value").alias("body"),
    )
    # A final line break does not start another line.
    body = F.regexp_replace("body", r"\n\z", "")
    lines = files.select("feed", F.posexplode(F.split(body, "\n")).alias("pos", "value"))
    return lines.select("feed", (F.col("pos") + 1).cast("int").alias("line_no"), "value")


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse rule lines into one row per rule.

    Input ``feed, line_no, value``.  Lines are trimmed of spaces, tabs and
    carriage returns; empty lines and lines starting with ``#`` are dropped.
    Output ``feed, line_no, text, action, protocol, src_ip, src_port,
    direction, dst_ip, dst_port, sid, content`` plus a ``tokens`` count.
    """
    text = F.regexp_replace(F.col("value"), TRIM_PATTERN, "")
    df = lines.select("feed", F.col("line_no").cast("int").alias("line_no"), text.alias("text"))
    df = df.filter((F.col("text") != "") & ~F.col("text").startswith("#"))
    tokens = F.split(F.col("text"), TOKEN_SEPARATOR)
    header = {name: F.get(tokens, i) for i, name in enumerate(HEADER_FIELDS)}
    t = F.col("text")
    return df.select(
        "feed",
        "line_no",
        "text",
        *[c.alias(n) for n, c in header.items()],
        F.when(t.rlike(SID_PATTERN), F.regexp_extract(t, SID_PATTERN, 1)).alias("sid"),
        F.when(t.rlike(CONTENT_PATTERN), F.regexp_extract(t, CONTENT_PATTERN, 1)).alias("content"),
        F.size(tokens).alias("tokens"),
    )


def skipped_lines(lines: DataFrame) -> DataFrame:
    """Blank and comment lines that :func:`parse_rules` drops (``feed, line_no``)."""
    text = F.regexp_replace(F.col("value"), TRIM_PATTERN, "")
    return lines.filter((text == "") | text.startswith("#")).select("feed", "line_no")
