"""Judge web addresses by a short list of rules, and by what such a list has in common.

A list names hosts and paths to allow or block.  It decides few addresses, but
those serve as labelled examples: frequent combinations of their words that
nearly always go with one verdict become rules for all other addresses.  The
combinations are mined with FP-growth.

Rules are matched through an index from each word to the rules that hold it: a
rule applies where all of its words are found.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"

EXAMPLES = 200_000  # addresses that rules are mined from, at most
EXAMPLE_WORDS = 10  # of one address that take part in mining, those that tell most
MIN_SUPPORT = 0.005  # share of the examples that a rule has to cover
MIN_EXAMPLES = 5  # that a rule has to cover, however few there are
MIN_CONFIDENCE = 0.9  # share of them that have the rule's verdict
MAX_RULES = 100_000  # that tasks hold in memory; support is raised until no more are left

# Host, start of the path, verdict.
LISTED = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"


@dataclass(frozen=True)
class MinedRule:
    words: tuple[str, ...]
    verdict: str
    confidence: float
    support: float


def _part(url: Column, n: int) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, n), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z lower-cased; empty without ``://``."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty without ``://``."""
    return _part(url, 2)


def url_words(url: Column) -> Column:
    """The distinct words of a whole address: parts of the host, and words of letters in the path and after it.

    Words are marked by where they stand (``com.``, ``/com``, ``?com``).  Numbers
    are left out, as they seldom return.
    """
    named = lambda words, before, after: F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit(before), w, F.lit(after)))
    letters = lambda part: F.split(F.lower(part), r"[^\p{L}]+")
    return F.array_distinct(F.concat(
        named(F.split(url_host(url), r"\."), "", "."), named(letters(url_path(url)), "/", ""), named(letters(_part(url, 3)), "?", ""),
    ))


def listed_rule(host: Column, path: Column, listed: tuple[tuple[str, str, str], ...]) -> Column:
    """``rule, verdict`` of the longest listed rule that fits; null if none does.

    A rule fits its host and all hosts below it, where the path starts with the
    rule's.  Of two equally long ones the first in the list counts.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(reversed(listed), key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def mine_rules(examples: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> list[MinedRule]:
    """Rules from ``examples`` (``url, verdict``), the surest first.

    At most ``EXAMPLES`` distinct addresses take part, chosen by their hash.  A
    rule is dropped if another one needs only some of its words for the same
    verdict and is at least as sure.
    """
    chosen = examples.where("url IS NOT NULL AND verdict IS NOT NULL").select("url", "verdict").distinct()
    chosen = cut_lineage(chosen.orderBy(F.xxhash64("url"), "url", "verdict").limit(EXAMPLES).withColumn("words", url_words(F.col("url"))))
    total = chosen.count()
    if total < MIN_EXAMPLES:
        return []
    min_support = max(min_support, MIN_EXAMPLES / total)

    # Only frequent words can be part of a rule.  A long address with many of
    # them has too many combinations, so those that go with one verdict lead.
    word = chosen.select("url", "verdict", F.explode("words").alias("word"))
    sides = word.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("blocked"))
    telling = F.greatest(F.col("blocked"), F.col("n") - F.col("blocked")) / F.col("n")
    frequent = sides.where(F.col("n") >= total * min_support).select("word", F.struct((-telling).alias("t"), (-F.col("n")).alias("n"), "word").alias("key"))
    leading = F.slice(F.sort_array(F.collect_list("key")), 1, EXAMPLE_WORDS)
    baskets = word.join(frequent, "word").groupBy("url", "verdict").agg(leading.alias("keys"))
    # Verdicts hold no mark of a word's place, so they differ from every word.
    items = cut_lineage(baskets.select(F.concat(F.col("keys.word"), F.array("verdict")).alias("items")))

    while True:
        # Examples without a frequent word are not among the baskets, but count.
        share = min(1.0, min_support * total / max(items.count(), 1))
        mined = FPGrowth(itemsCol="items", minSupport=share, minConfidence=min_confidence).fit(items).associationRules
        mined = mined.where(F.col("consequent")[0].isin(ALLOW, BLOCK) & ~F.arrays_overlap("antecedent", F.array(F.lit(ALLOW), F.lit(BLOCK))))
        rows = mined.select("antecedent", F.col("consequent")[0].alias("verdict"), "confidence", "support").limit(MAX_RULES + 1).collect()
        if len(rows) <= MAX_RULES:
            break
        min_support *= 2
    rules = sorted((MinedRule(tuple(sorted(r.antecedent)), r.verdict, r.confidence, r.support) for r in rows), key=lambda r: (-r.confidence, len(r.words), -r.support, r.words))
    kept: dict[tuple[str, ...], MinedRule] = {}
    for rule in rules:
        if not any(part in kept and kept[part].verdict == rule.verdict for part in _parts(rule.words)):
            kept[rule.words] = rule
    return list(kept.values())


def _parts(words: tuple[str, ...]) -> list[tuple[str, ...]]:
    """All non-empty selections of a rule's words but the whole; a rule has at most ``EXAMPLE_WORDS``."""
    return [tuple(w for i, w in enumerate(words) if mask >> i & 1) for mask in range(1, (1 << len(words)) - 1)]


def mined_verdict(words: Column, rules: list[MinedRule], default: str = ALLOW) -> Column:
    """``verdict, words, confidence`` of the surest rule whose words are all there, or ``default``."""
    index: dict[str, list[int]] = {}
    for number, rule in enumerate(rules):
        for word in rule.words:
            index.setdefault(word, []).append(number)

    @F.pandas_udf("verdict string, words string, confidence double")
    def judge(column: pd.Series) -> pd.DataFrame:
        out = []
        for found in column:
            hits = Counter(number for word in found for number in index.get(word, ()))
            first = min((n for n, count in hits.items() if count == len(rules[n].words)), default=None)
            out.append((default, None, None) if first is None else (rules[first].verdict, " ".join(rules[first].words), rules[first].confidence))
        return pd.DataFrame(out, columns=["verdict", "words", "confidence"]).astype({"confidence": "float64"})

    return judge(words)


def judge_urls(pages: DataFrame, listed: tuple[tuple[str, str, str], ...] = LISTED) -> DataFrame:
    """``pages`` with ``host, path, rule, verdict, mined_words, mined_confidence``.

    ``rule`` is the listed rule that decided; where there is none, ``verdict`` is
    that of the mined rules, or ``allow`` if none of them applies.

    A null address, or one without ``://``, has an empty host and path and is
    allowed.  Addresses of any length count in full.  Repeated rows get the same
    verdict each.  An empty table gives no rows.  Columns of ``pages`` named like
    the new ones are replaced.
    """
    added = ["host", "path", "rule", "verdict", "mined_words", "mined_confidence"]
    url = F.col("url")
    fit = listed_rule(url_host(url), url_path(url), listed)
    rules = mine_rules(pages.select("url", fit["verdict"].alias("verdict")))

    mined = mined_verdict(url_words(F.coalesce(url, F.lit(""))), rules)
    judged = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c not in added], url_host(url).alias("host"), url_path(url).alias("path"), fit.alias("__fit"), mined.alias("__mined"))
    decided = F.col("__fit").isNotNull()
    return judged.withColumns({
        "rule": F.col("__fit.rule"),
        "verdict": F.coalesce("__fit.verdict", "__mined.verdict"),
        "mined_words": F.when(~decided, F.col("__mined.words")),
        "mined_confidence": F.when(~decided, F.col("__mined.confidence")),
    }).drop("__fit", "__mined")


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages)
