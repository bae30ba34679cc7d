"""Find credentials in texts: known patterns, and strings too random to be words.

Three patterns find credentials by their shape: assignments to names such as
``password``, access key ids, and long hexadecimal runs.  Beside them, every
long unbroken string is measured: a window slides over it, and the string
counts as a secret if the characters of some window are spread more evenly
(Shannon entropy) than its character class allows.  An allow list keeps
harmless strings, such as UUIDs, from being reported by that measure.

All steps are built-in expressions over one row, so a scan is a projection:
nothing is shuffled, and a text is never split over rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.sources.tables import read_table

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_RUN = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/=_-]{20,}"

# Order of the kinds where spans start at the same place.
KINDS = ("assign", "access", "hex", "entropy")

UUID = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
RULER = r"^([-=_/+])\1*+$"
# Parts between separators that say they are no secret, and a key that is published as an example.
# A part is tried from its beginning only, or long parts would take very long.
EXAMPLE = (
    r"(?i)wJalrXUtnFEMI/K7MDENG/bPxRfiCYEXAMPLEKEY"
    r"|(?:[=/_-]|(?<![^=/_-]))[^=/_-]*(?:example|placeholder|changeme)[^=/_-]*[=/_-]?"
)


@dataclass(frozen=True)
class EntropyRule:
    """Least entropy, in bits per character, at which a window of ``window`` characters is random.

    Classes are tried in order of the fields.  Strings without digits are held
    to the highest bounds, since compound words and paths are made of letters.
    In one case there are fewer letters to choose from, so random strings reach
    less; the bound for them is just above long compound words.
    """

    window: int = 20
    hexadecimal: float = 3.0
    with_digits: float = 3.5
    one_case: float = 3.9
    letters: float = 4.1
    allowed: tuple[str, ...] = (UUID, RULER)
    harmless_parts: str = EXAMPLE  # left out; what stands before and after is measured


SPAN = "array<struct<start:int,kind_order:int,end:int,kind:string>>"


def _spans(text: Column, pattern: str, kind: str, keep, group: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` passes ``keep``.

    The pieces between matches and the matches alternate, so their lengths add
    up to each match's position (in code points).
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

    def add(acc: Column, x: Column) -> Column:
        begin = acc["at"] + F.length(x["gap"])
        end = begin + F.coalesce(F.length(x["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), end.alias("end"), F.lit(kind).alias("kind"))
        kept = F.when(x["hit"].isNotNull() & keep(x["part"]), F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    return F.aggregate(found, start, add, lambda acc: acc["spans"])


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Highest Shannon entropy of any ``window`` successive characters; null for shorter strings.

    The sum of ``n * log2(n)`` over character counts is carried along: one
    character leaves the window, one enters, and only their two counts change.
    """
    # The string is split once, outside the loop over its characters.
    return F.transform(F.array(F.split(candidate, "")), lambda chars: _max_entropy(chars, window))[0]


def _max_entropy(chars: Column, window: int) -> Column:
    terms = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    term = lambda n: F.element_at(terms, n + 1)
    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("double").alias("least"))

    def slide(acc: Column, i: Column) -> Column:
        # i counts from 1; the window before this step ends at i - 1.
        first = F.greatest(i - window, F.lit(1))
        leaving = F.element_at(chars, first)
        before = F.slice(chars, first, i - first)
        n_out = F.size(before) - F.size(F.array_remove(before, leaving))
        less = F.when(i > window, term(n_out - 1) - term(n_out)).otherwise(0.0)
        rest_from = F.greatest(i - window + 1, F.lit(1))
        rest = F.slice(chars, rest_from, i - rest_from)
        n_in = F.size(rest) - F.size(F.array_remove(rest, F.element_at(chars, i)))
        total = acc["total"] + less + term(n_in + 1) - term(n_in)
        least = F.when(i >= window, F.least(acc["least"], total)).otherwise(acc["least"])
        return F.struct(total.alias("total"), least.alias("least"))

    return F.aggregate(
        F.sequence(F.lit(1), F.size(chars)), start, slide,
        lambda acc: F.lit(math.log2(window)) - acc["least"] / window,
    )


def _holds_random(candidate: Column, rule: EntropyRule) -> Column:
    """True if a stretch of ``candidate`` between harmless parts is random."""
    stretches = F.split(F.regexp_replace(candidate, rule.harmless_parts, " "), " ")
    return F.exists(F.filter(stretches, lambda s: F.length(s) >= rule.window), lambda s: _is_random(s, rule))


def _is_random(candidate: Column, rule: EntropyRule) -> Column:
    allowed = F.lit(False)
    for pattern in rule.allowed:
        allowed = allowed | candidate.rlike(pattern)
    bound = (
        F.when(candidate.rlike(r"^(?=.*[0-9])([0-9a-f]+|[0-9A-F]+)$"), rule.hexadecimal)
        .when(candidate.rlike("[0-9]"), rule.with_digits)
        .when(candidate.rlike("^([a-z]+|[A-Z]+)$"), rule.one_case)
        .otherwise(rule.letters)
    )
    return F.when(allowed, False).otherwise(max_window_entropy(candidate, rule.window) >= bound)


def secret_spans(text: Column, rule: EntropyRule = EntropyRule()) -> Column:
    """All spans of ``text`` (null: empty) as ``(start, kind_order, end, kind)``, in order.

    Positions count code points from 0, ends are exclusive.  Spans of different
    kinds may overlap.  Each scan runs only on texts that its pattern can match.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast(SPAN)
    base = [
        F.when(text.rlike(ASSIGNMENT), _spans(text, ASSIGNMENT, "assign", lambda v: F.length(v) >= 6, group=2)).otherwise(none),
        F.when(text.contains("AKIA"), _spans(text, ACCESS_KEY, "access", lambda v: F.length(v) >= 20)).otherwise(none),
        F.when(text.rlike(r"[0-9a-f]{24}"), _spans(text, HEX_RUN, "hex", lambda v: F.lit(True))).otherwise(none),
        F.when(text.rlike(CANDIDATE), _spans(text, CANDIDATE, "entropy", lambda v: _holds_random(v, rule))).otherwise(none),
    ]
    return F.array_sort(F.concat(*base))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each stretch covered by spans replaced by ``mask``.

    Overlapping and touching spans are masked once.  Texts without spans, and
    null, stay as they are.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(acc: Column, s: Column) -> Column:
        fresh = F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
        apart = (s["start"] > acc["at"]) | (F.size(acc["parts"]) == 0)
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(apart, fresh).otherwise(acc["parts"]).alias("parts"))

    masked = F.aggregate(spans, start, cut, lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def find_secrets(documents: DataFrame, text: str = "text", rule: EntropyRule = EntropyRule()) -> DataFrame:
    """``documents`` with ``secrets``, the spans found in each text.

    Null and empty texts have none.  Repeated rows are scanned each on their
    own.  A column already named ``secrets`` is replaced.
    """
    return documents.withColumn("secrets", secret_spans(F.col(text), rule))


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets masked in ``text`` and ``n_chars`` brought in line.

    Null texts and texts without secrets stay as they are, and no row is dropped.
    """
    # The spans are computed once, below an array that is never split.
    found = documents.withColumn("__secrets", secret_spans(F.col("text")))
    text = redact(F.col("text"), F.col("__secrets"))
    masked = found.withColumn("text", F.when(F.size("__secrets") > 0, text).otherwise(F.col("text")))
    n_chars = F.when(F.size("__secrets") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint")
    return masked.withColumn("n_chars", n_chars).select(*[F.col(f"`{c}`") for c in documents.columns])


def scan_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, all spans."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
        count("entropy"),
    )
