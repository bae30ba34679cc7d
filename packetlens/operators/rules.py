"""Compiling parsed rules into a joinable rule table.

``compile_rules`` turns each parsed rule into pattern bytes, a destination
port bucket for the packet join and a status.  Content is mixed text and
``|..|`` hex: outside pipes each character is one byte (ISO-8859-1); a pipe
toggles hex mode, where each pair of hex digits is one byte, optionally
followed by one space.

The whole compilation is built-in array and string expressions (``split`` on
the pipe, indexed ``transform``, ``unhex``), so it needs no Python worker and
no shuffle.  Bad rules are kept with a status instead of aborting the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUPPORTED_PROTOCOLS = ("tcp", "udp")

# Statuses in the order they are tested; the first that applies wins.
RULE_STATUSES = ("no_sid", "bad_header", "no_content", "bad_content", "unsupported_protocol", "inert_header", "ok")

# Repeated groups are possessive (``*+``): Java then needs no stack for them, so a
# rule of any length can be read.  ``\z`` is the very end; ``$`` also matches
# before a last line break.
HEX_SEGMENT = r"\A([0-9A-Fa-f]{2} ?)*+\z"
ABOVE_LATIN1 = r"[^\x00-\xFF]"
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_ADDRESS = rf"\A{OCTET}(\.{OCTET}){{3}}\z"
PORT_NUMBER = r"\A(0|[1-9][0-9]{0,4})\z"
NO_PORT_BUCKET = -1  # bucket of rules whose destination port is "any"

COMPILED_COLUMNS = [
    "feed", "line_no", "sid", "protocol", "src_ip", "src_port", "dst_ip", "dst_port",
    "content", "pattern", "pattern_len", "port_bucket", "status",
]


def is_any(token: Column) -> Column:
    return F.lower(token) == "any"


def port_value(token: Column) -> Column:
    """Integer value of a plain decimal port 0..65535 without leading zeros, else NULL."""
    n = F.when(token.rlike(PORT_NUMBER), token.cast("int"))
    return F.when(n <= 65535, n)


def address_ok(token: Column) -> Column:
    return F.coalesce(is_any(token) | token.rlike(IPV4_ADDRESS), F.lit(False))


def port_ok(token: Column) -> Column:
    return F.coalesce(is_any(token) | port_value(token).isNotNull(), F.lit(False))


def content_parts(content: Column) -> Column:
    """Content split on pipes: even positions are text, odd positions hex."""
    return F.split(content, r"\|", -1)


def content_is_valid(content: Column) -> Column:
    parts = content_parts(content)
    closed = F.size(parts) % 2 == 1
    hex_ok = F.forall(
        F.transform(parts, lambda x, i: (i % 2 == 0) | x.rlike(HEX_SEGMENT)),
        lambda ok: ok,
    )
    latin1 = ~content.rlike(ABOVE_LATIN1)
    return closed & hex_ok & latin1


def content_to_pattern(content: Column) -> Column:
    """Pattern bytes of a content string (NULL when the content is not valid)."""
    parts = content_parts(content)
    as_hex = F.transform(
        parts,
        lambda x, i: F.when(
            i % 2 == 0,
            # Characters above U+00FF make the content invalid; they are masked
            # here only so that encoding cannot fail before the validity test.
            F.hex(F.encode(F.regexp_replace(x, ABOVE_LATIN1, "?"), "ISO-8859-1")),
        ).otherwise(F.regexp_replace(x, " ", "")),
    )
    return F.when(content_is_valid(content), F.unhex(F.array_join(as_hex, "")))


def rule_status(df_cols: dict[str, Column]) -> Column:
    c = df_cols
    header_ok = (
        address_ok(c["src_ip"]) & address_ok(c["dst_ip"]) & port_ok(c["src_port"]) & port_ok(c["dst_port"])
    )
    return (
        F.when(c["sid"].isNull(), "no_sid")
        .when(c["tokens"] < 7, "bad_header")
        .when(c["content"].isNull(), "no_content")
        .when(c["pattern"].isNull(), "bad_content")
        .when(~c["protocol"].isin(*SUPPORTED_PROTOCOLS), "unsupported_protocol")
        .when(~header_ok, "inert_header")
        .otherwise("ok")
    )


def compile_rules(parsed: DataFrame) -> DataFrame:
    """Add ``pattern, pattern_len, port_bucket, status`` to parsed rules; lower-case ``protocol``.

    ``port_bucket`` is the destination port when it is a plain decimal
    0..65535, else -1.  Usable rules are the rows with status ``ok``.
    """
    df = parsed.withColumns(
        {
            "protocol": F.lower("protocol"),
            "pattern": content_to_pattern(F.col("content")),
        }
    )
    df = df.withColumns(
        {
            "pattern_len": F.octet_length("pattern"),
            "port_bucket": F.coalesce(port_value(F.col("dst_port")), F.lit(NO_PORT_BUCKET)),
        }
    )
    cols = {n: F.col(n) for n in ["sid", "tokens", "content", "pattern", "protocol", "src_ip", "dst_ip", "src_port", "dst_port"]}
    return df.withColumn("status", rule_status(cols))


def usable_rules(compiled: DataFrame) -> DataFrame:
    """Rules that take part in matching: status ``ok``, with numeric header fields.

    Adds ``src_ip_any, dst_ip_any`` and the integer ports ``src_port_num`` and
    ``dst_port_num`` (NULL for ``any``) so the packet join compares numbers
    instead of formatting every packet port as text.  For usable rules the two
    are equivalent: their port tokens are canonical decimals.
    """
    return compiled.filter(F.col("status") == "ok").withColumns(
        {
            "src_ip_any": is_any(F.col("src_ip")),
            "dst_ip_any": is_any(F.col("dst_ip")),
            "src_port_num": port_value(F.col("src_port")),
            "dst_port_num": port_value(F.col("dst_port")),
        }
    )


def duplicate_sids(compiled: DataFrame) -> DataFrame:
    """Signature ids used by two or more rule rows: ``sid, lines, distinct_texts, usable``."""
    return (
        compiled.filter(F.col("sid").isNotNull())
        .groupBy("sid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("text").alias("distinct_texts"),
            F.count_if(F.col("status") == "ok").alias("usable"),
        )
        .filter(F.col("lines") >= 2)
    )


def status_summary(compiled: DataFrame, skipped: DataFrame) -> DataFrame:
    """Rule rows per ``(feed, status)``; blank and comment lines count as ``skipped``."""
    rows = compiled.select("feed", "status").unionByName(skipped.select("feed", F.lit("skipped").alias("status")))
    return rows.groupBy("feed", "status").agg(F.count(F.lit(1)).alias("rules"))


# Reference statements in DuckDB SQL over ``rule_lines``, used by the tests.
# DuckDB list lambdas number elements from 1, so text parts sit at odd indexes.

RULES_CTE = r"""
lines AS (SELECT feed, line_no, regexp_replace(value, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS text FROM rule_lines),
parsed AS (
  SELECT feed, line_no, text, regexp_split_to_array(text, '[\t\n\x0B\f\r ]+') AS tok,
    CASE WHEN regexp_matches(text, '(?s)sid:(.*?);') THEN regexp_extract(text, '(?s)sid:(.*?);', 1) END AS sid,
    CASE WHEN regexp_matches(text, '(?s)content:"(.*?)"') THEN regexp_extract(text, '(?s)content:"(.*?)"', 1) END AS content
  FROM lines WHERE text <> '' AND NOT starts_with(text, '#')),
loaded AS (
  SELECT feed, line_no, text, tok[1] AS action, tok[2] AS protocol, tok[3] AS src_ip, tok[4] AS src_port,
    tok[5] AS direction, tok[6] AS dst_ip, tok[7] AS dst_port, sid, content, len(tok) AS tokens
  FROM parsed),
patterned AS (
  SELECT *,
    CASE WHEN content IS NOT NULL
      AND len(string_split(content, '|')) % 2 = 1
      AND list_bool_and(list_transform(string_split(content, '|'),
            lambda x, i: i % 2 = 1 OR regexp_full_match(x, '([0-9A-Fa-f]{2} ?)*')))
      AND NOT regexp_matches(content, '[^\x{00}-\x{FF}]')
    THEN unhex(array_to_string(list_transform(string_split(content, '|'),
            lambda x, i: CASE WHEN i % 2 = 1
              THEN array_to_string(list_transform(range(1, length(x) + 1), lambda j: printf('%02X', unicode(substr(x, j, 1)))), '')
              ELSE replace(x, ' ', '') END), ''))
    END AS pattern
  FROM loaded),
checked AS (
  SELECT *,
    (lower(src_ip) = 'any' OR regexp_full_match(src_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')) AS src_ip_ok,
    (lower(dst_ip) = 'any' OR regexp_full_match(dst_ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}')) AS dst_ip_ok,
    (lower(src_port) = 'any' OR (regexp_full_match(src_port, '0|[1-9][0-9]{0,4}') AND TRY_CAST(src_port AS INTEGER) <= 65535)) AS src_port_ok,
    (lower(dst_port) = 'any' OR (regexp_full_match(dst_port, '0|[1-9][0-9]{0,4}') AND TRY_CAST(dst_port AS INTEGER) <= 65535)) AS dst_port_ok
  FROM patterned),
rules AS (
  SELECT feed, line_no, text, action, direction, sid, lower(protocol) AS protocol, src_ip, src_port, dst_ip, dst_port,
    content, pattern, octet_length(pattern) AS pattern_len,
    CASE WHEN regexp_full_match(dst_port, '0|[1-9][0-9]{0,4}') AND TRY_CAST(dst_port AS INTEGER) <= 65535 THEN TRY_CAST(dst_port AS INTEGER) ELSE -1 END AS port_bucket,
    CASE WHEN sid IS NULL THEN 'no_sid'
         WHEN tokens < 7 THEN 'bad_header'
         WHEN content IS NULL THEN 'no_content'
         WHEN pattern IS NULL THEN 'bad_content'
         WHEN lower(protocol) NOT IN ('tcp', 'udp') THEN 'unsupported_protocol'
         WHEN NOT (coalesce(src_ip_ok, false) AND coalesce(dst_ip_ok, false) AND coalesce(src_port_ok, false) AND coalesce(dst_port_ok, false)) THEN 'inert_header'
         ELSE 'ok' END AS status
  FROM checked)"""

RULES_LOAD_SQL = f"""WITH {RULES_CTE}
SELECT feed, line_no, text, action, protocol, src_ip, src_port, direction, dst_ip, dst_port, sid, content FROM loaded"""

RULES_COMPILE_SQL = f"""WITH {RULES_CTE}
SELECT {', '.join(COMPILED_COLUMNS)} FROM rules"""

DUPLICATE_SIDS_SQL = f"""WITH {RULES_CTE}
SELECT sid, count(*) AS lines, count(DISTINCT text) AS distinct_texts, count(*) FILTER (WHERE status = 'ok') AS usable
FROM rules WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) >= 2"""

RULE_STATUS_SUMMARY_SQL = f"""WITH {RULES_CTE}
SELECT feed, status, count(*) AS rules FROM (
  SELECT feed, status FROM rules
  UNION ALL SELECT feed, 'skipped' FROM lines WHERE text = '' OR starts_with(text, '#')
) GROUP BY feed, status"""

WORD_COUNT_SQL = r"""SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM rule_lines
) WHERE word <> '' GROUP BY word"""
