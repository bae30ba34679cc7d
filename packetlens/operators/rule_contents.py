"""Rules with all their contents, and where in a payload these may occur.

A rule can name several contents.  ``!`` excludes one, ``nocase`` ignores the
case of A-Z, ``offset`` and ``depth`` say where it may lie in the payload,
``distance`` and ``within`` where it may lie behind the content before it.
"""

from __future__ import annotations

import json
import sys
from base64 import b64decode
from bisect import bisect_left, bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from packetlens.operators.rules import content_to_pattern, rule_status

try:
    from pyspark import cloudpickle
except ImportError:  # older layouts ship it elsewhere
    cloudpickle = None

# Ship this module's code with the UDF, so executors need only pandas.
if cloudpickle is not None and hasattr(cloudpickle, "register_pickle_by_value"):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPTIONS = r"(?s)\((.*)\)"  # from the first ( to the last )
OPTION = r'(?:[^";]++|"[^"]*+(?:"|\z))++'  # up to a semicolon outside quotes
CONTENT = r'(?s)\A(?:uri)?content:\s*+(!?)\s*+"([^"]*+)"\z'
POSITION = r"\A(offset|depth|distance|within):(.*)\z"
POSITIONS = ["offset", "depth", "distance", "within"]
WHOLE_NUMBER = r"\A\s*+-?[0-9]{1,9}\z"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_bytes(value: Column) -> Column:
    """A binary value with the bytes A-Z in lower case."""
    return F.encode(F.translate(F.decode(value, "ISO-8859-1"), UPPER, LOWER), "ISO-8859-1")


def read_contents(compiled: DataFrame) -> DataFrame:
    """Contents of each rule that has any: ``feed, line_no, contents, readable``.

    ``contents`` is an array, in the rule's order, of structs with ``negated,
    nocase, pattern, offset, depth, distance, within``.  ``readable`` is false if a
    content or one of its numbers cannot be read.
    """
    rules = compiled.dropDuplicates(["feed", "line_no"])
    options = rules.select(
        "feed", "line_no", F.posexplode(F.regexp_extract_all(F.regexp_extract("text", OPTIONS, 1), F.lit(OPTION), F.lit(0))).alias("at", "option")
    ).withColumn("option", F.regexp_replace("option", r"\A\s++|\s++\z", ""))
    option = F.col("option")
    is_content = option.rlike(r"\A(uri)?content:")
    # An option belongs to the last content before it.
    nth = F.count_if(is_content).over(W.partitionBy("feed", "line_no").orderBy("at"))
    named = F.regexp_extract(option, POSITION, 1)
    number = F.regexp_extract(option, POSITION, 2)
    parts = options.withColumns({
        "nth": nth,
        "pattern": F.when(option.rlike(CONTENT), content_to_pattern(F.regexp_extract(option, CONTENT, 2))),
        "unread": F.when(named != "", ~number.rlike(WHOLE_NUMBER)).otherwise(False),
        "named": named,
        "number": F.when(number.rlike(WHOLE_NUMBER), F.trim(number).cast("int")),
    }).where("nth > 0")
    contents = parts.groupBy("feed", "line_no", "nth").agg(
        F.bool_or(is_content & (F.regexp_extract(option, CONTENT, 1) == "!")).alias("negated"),
        F.bool_or(option == "nocase").alias("nocase"),
        F.max("pattern").alias("pattern"),
        *[F.max_by("number", F.when(F.col("named") == name, F.col("at"))).alias(name) for name in POSITIONS],
        F.bool_or("unread").alias("unread"),
    )
    fold = F.when(F.col("nocase"), lower_bytes(F.col("pattern"))).otherwise(F.col("pattern")).alias("pattern")
    content = F.struct("nth", "negated", "nocase", fold, *POSITIONS)
    return contents.groupBy("feed", "line_no").agg(
        F.array_sort(F.collect_list(content)).alias("contents"), (~F.bool_or(F.col("unread") | F.col("pattern").isNull())).alias("readable")
    )


def with_search_pattern(compiled: DataFrame, contents: DataFrame) -> DataFrame:
    """Rules that have a content to look for, with ``contents``, as compiled rules whose ``pattern`` is the longest one.

    ``pattern`` is in lower case, to be searched for in payloads in lower case.
    The status no longer depends on the rule's first content.
    """
    plain = F.filter("contents", lambda c: ~c["negated"])
    longest = F.array_max(F.transform(plain, lambda c: F.struct(F.octet_length(c["pattern"]).alias("size"), c["pattern"].alias("pattern"))))
    rules = compiled.dropDuplicates(["feed", "line_no"]).join(contents.where("readable"), ["feed", "line_no"]).where(F.size(plain) > 0)
    rules = rules.withColumn("pattern", lower_bytes(longest["pattern"])).withColumn("content", F.lit(""))
    header = ["sid", "tokens", "content", "pattern", "protocol", "src_ip", "dst_ip", "src_port", "dst_port"]
    return rules.withColumns({"pattern_len": F.octet_length("pattern"), "status": rule_status({c: F.col(c) for c in header})})


def _places(payload: bytes, pattern: bytes) -> list[int]:
    """Where ``pattern`` begins in ``payload``, overlapping places included."""
    places, at = [], payload.find(pattern)
    while at >= 0:
        places.append(at)
        at = payload.find(pattern, at + 1)
    return places


def contents_fit(payload: bytes, contents: list[dict]) -> bool:
    """Whether the plain contents can have places such that no negated one has any."""
    ends = [0]  # where the last plain content can end, ascending
    lower = None
    # All places of a content matter only to contents that lie behind another.
    linked = any(c["distance"] is not None or c["within"] is not None for c in contents)
    for c in contents:
        if c["nocase"] and lower is None:
            lower = payload.lower()
        size, offset = len(c["pattern"]), c["offset"] or 0
        last = len(payload) if c["depth"] is None else offset + c["depth"]
        if not linked:
            first = max(offset, 0)
            found = first <= last and (lower if c["nocase"] else payload).find(bytes(c["pattern"]), first, last) >= 0
            if found == c["negated"]:
                return False
            continue
        places = [at for at in _places(lower if c["nocase"] else payload, bytes(c["pattern"])) if offset <= at <= last - size]
        if c["distance"] is None and c["within"] is None:
            if bool(places) == c["negated"]:
                return False
            ends = ends if c["negated"] else [at + size for at in places]
            continue
        distance = c["distance"] or 0
        room = len(payload) + abs(distance) if c["within"] is None else c["within"]  # behind the end of the content before, plus distance
        if c["negated"]:
            ends = [e for e in ends if bisect_left(places, e + distance) >= bisect_right(places, e + distance + room - size)]
        else:
            ends = [at + size for at in places if bisect_left(ends, at + size - distance - room) < bisect_right(ends, at - distance)]
        if not ends:
            return False
    return True


def _read_contents_text(text: str) -> list[dict]:
    blank = dict.fromkeys(POSITIONS)
    return [blank | c | {"pattern": b64decode(c["pattern"])} for c in json.loads(text)]


@F.pandas_udf(BooleanType())
def payload_fits(payload: pd.Series, contents: pd.Series) -> pd.Series:
    """Whether a payload meets all conditions of a rule's contents; false where either is null.

    ``contents`` are given as JSON text, so each rule's are read once for many packets.
    """
    read = {text: _read_contents_text(text) for text in contents.dropna().unique()}
    return pd.Series([p is not None and c in read and contents_fit(bytes(p), read[c]) for p, c in zip(payload, contents)], dtype=bool)
