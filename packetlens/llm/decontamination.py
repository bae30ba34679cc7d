"""Find documents that hold benchmark questions, also with other numbers and names.

Texts are reduced to templates: numbers, units after a number, and capitalised
words within a sentence become typed placeholders.  Documents and benchmark
items that share windows of such a template are joined on the windows' hashes.
A placeholder that stands for one value throughout an item has to stand for
one value in the document too; otherwise the stretch only looks alike.

A window goes on until it holds enough plain words, so texts rich in numbers
and names have windows too.  Items with fewer plain words than that are too
alike as templates and are searched for with their own values.

All steps are built-in expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.session import broadcast_if_bounded, cut_lineage
from packetlens.sources.tables import read_table

WINDOW = 8  # least words of a template window
SHORT = 11  # items of fewer words get narrower windows
MIN_PLAIN = 4  # least words of a window that are not placeholders
MIN_COVERAGE = 0.3  # share of an item's windows that a document has to hold
MAX_BROADCAST_WINDOWS = 2_000_000  # about 50 MB

# Private-use characters stand for, or mark, the values of placeholders.
NAME, UNIT, NUMBER = "\ue000", "\ue001", "\ue002"
MARKS = (NAME, UNIT, NUMBER)
AFTER_MARKS = "\ue003"

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "ft", "mile", "miles", "g", "kg", "mg", "lb", "lbs", "ounces",
    "ml", "l", "litres", "liters", "s", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
    "euros", "dollars", "cents", "percent", "degrees", "mph", "kmh", "watts", "volts", "joules",
)

# German capitalises all nouns.  Those behind one of these words are no names.
GERMAN_ARTICLES = (
    "der", "die", "das", "den", "dem", "ein", "eine", "einen", "einem", "einer", "eines", "kein", "keine", "keinen",
    "im", "vom", "beim", "zum", "zur",
)

# A capitalised word that does not begin a sentence.
NAME_PATTERN = rf"(?=\p{{Lu}})(?<=[\p{{Ll}}\p{{Nd}},;:)]\x20)(?<!\b(?:{'|'.join(GERMAN_ARTICLES)})\x20)[\p{{L}}\p{{M}}]+"
UNIT_PATTERN = rf"(?i)(\p{{Nd}}\x20?)({'|'.join(UNITS)})(?![\p{{L}}\p{{Nd}}])"
# Possessive (``*+``), so Java needs no stack for numbers with very many parts.
NUMBER_PATTERN = r"\p{Nd}+(?:[.,:]\p{Nd}+)*+"


def _placeholders(text: Column, name: str, unit: str, number: str) -> Column:
    """Lower-case ``text`` with names, units and numbers replaced as given."""
    named = F.regexp_replace(text, NAME_PATTERN, name)
    with_numbers = F.regexp_replace(F.regexp_replace(named, UNIT_PATTERN, unit), NUMBER_PATTERN, number)
    return F.lower(F.when(text.rlike(r"\p{Nd}"), with_numbers).otherwise(named))


def marked_words(text: Column) -> Column:
    """Words of ``text`` in order; the values of placeholders stay, behind their type's mark."""
    marked = _placeholders(text, f" {NAME}$0", f"$1 {UNIT}$2", f" {NUMBER}$0")
    pattern = rf"{NUMBER}{NUMBER_PATTERN}|[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+"
    return F.regexp_extract_all(marked, F.lit(pattern), F.lit(0))


def _is_slot(word: Column) -> Column:
    return (word >= NAME) & (word < AFTER_MARKS)


def _value(word: Column) -> Column:
    """Hash of a word as it stands in the text."""
    return F.xxhash64(F.when(_is_slot(word), F.substring(word, 2, 1 << 30)).otherwise(word))


def _hashed_words(rows: DataFrame, key: str, exact: bool = True) -> DataFrame:
    """Each text that has words: their hashes as a template and, if ``exact``, as they stand, and where plain words and placeholders are."""
    words = rows.select(key, marked_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    places = F.sequence(F.lit(0), F.size("words") - 1)
    return words.select(
        key,
        "words",
        F.transform("words", lambda w: F.xxhash64(F.when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w))).alias("typed"),
        *([F.transform("words", _value).alias("valued")] if exact else []),
        F.filter(places, lambda i: ~_is_slot(F.get("words", i))).alias("plain"),
        F.filter(places, lambda i: _is_slot(F.get("words", i))).alias("slots"),
    )


def _windows(width: int, exact: bool, inside: bool = False) -> Column:
    """Windows of a text's hashed words that begin at each word, as ``(pos, width, window)``.

    A window has ``width`` words or, unless ``exact``, as many more as it takes
    to hold ``MIN_PLAIN`` plain ones (all, if ``width`` is less).  ``window`` is
    null where the text ends before.  Exact windows are made of values.

    An item's first word is plain, but looks like a name ``inside`` another text,
    as in "Question: What is".  Names there also begin a window as plain words.
    """
    words = F.col("valued" if exact else "typed")

    def window(start: Column, plain_before: Column, opening: bool = False) -> Column:
        def placed(end: Column, hashed: Column) -> Column:
            return F.struct(start.alias("pos"), (end - start).alias("width"), F.when(end <= F.size(words), hashed).alias("window"))

        first = _value(F.get("words", start)) if opening else F.get(words, start)
        regular = F.xxhash64(first, *[F.get(words, start + k) for k in range(1, width)])
        more = min(width, MIN_PLAIN) - opening
        if exact or not more:
            return placed(start + width, regular)
        last = F.get("plain", plain_before + more - 1)
        end = F.coalesce(last, F.size(words)) + 1
        longer = F.xxhash64(regular, F.slice(words, start + width + 1, end - start - width))
        # Most windows need no more words, so that is tested first.
        return F.when(last < start + width, placed(start + width, regular)).otherwise(placed(end, longer))

    # The n-th placeholder, at word i, has i - n plain words before it.
    every = [F.transform("plain", lambda i, n: window(i, n)), F.transform("slots", lambda i, n: window(i, i - n))]
    if inside and not exact:
        is_name = lambda i: F.get(words, i) == F.xxhash64(F.lit(NAME))
        every.append(F.transform("slots", lambda i, n: F.when(is_name(i), window(i, i - n, opening=True))))
    return F.concat(*every)


def _item_windows(benchmark: DataFrame) -> tuple[DataFrame, list[tuple[int, bool]]]:
    """All windows of the items, and the kinds of windows among them: least width, and if exact.

    A short item gets narrower windows, so that one changed word at its edge
    does not hide it.
    """
    items = _hashed_words(benchmark, "item_id")
    size = F.size("typed")
    least = F.when(size < SHORT, F.least(size, F.lit(WINDOW - 1))).otherwise(WINDOW)
    exact = F.size("plain") < F.least(least, F.lit(MIN_PLAIN))
    items = cut_lineage(items.withColumns({"least": least, "exact": exact}))
    kinds = [(r.least, r.exact) for r in items.select("least", "exact").distinct().collect()]  # at most 2 * WINDOW
    kinds = kinds or [(WINDOW, False)]
    every = F.coalesce(*[F.when((F.col("least") == k[0]) & (F.col("exact") == k[1]), _windows(*k)) for k in kinds])
    whole = items.select("item_id", F.filter(every, lambda w: w["window"].isNotNull()).alias("every"))
    return whole.select("item_id", F.size("every").alias("item_windows"), F.inline("every")).withColumnRenamed("pos", "item_pos"), kinds


def _slots(rows: DataFrame, key: str, pos: str, value: str) -> DataFrame:
    """Placeholders of each text: key, word position, marked value."""
    words = rows.select(key, F.posexplode(marked_words(F.col("text"))).alias(pos, value))
    return words.where(F.substring(value, 1, 1).isin(*MARKS))


def contaminated(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it holds.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Columns: ``doc_id, item_id,
    windows`` (distinct item windows found), ``coverage`` (of the item's windows)
    and ``changed_slots`` (placeholder values that differ from the item's).

    Null and empty texts hold nothing and are held by nothing.  Repeated rows
    count once.  An item shorter than a window has to occur as a whole, and one
    with fewer than ``MIN_PLAIN`` plain words with its own numbers and names.
    """
    docs, items = documents.select("doc_id", "text"), benchmark.select("item_id", "text")
    windows, kinds = _item_windows(items)
    index, _ = broadcast_if_bounded(cut_lineage(windows), MAX_BROADCAST_WINDOWS)

    # Documents are searched at every word, so it does not matter where a stretch begins.
    every = F.concat(*[_windows(*kind, inside=True) for kind in kinds])
    placed = _hashed_words(docs, "doc_id", any(exact for _, exact in kinds)).select("doc_id", F.inline(every)).drop("width")
    found = placed.where(F.col("window").isNotNull()).join(index, "window")
    matches = cut_lineage(found.select("doc_id", "item_id", "pos", "item_pos", "width", "item_windows"))
    suspects = docs.join(matches.select("doc_id").distinct(), "doc_id", "left_semi")

    # A stretch is a run of matches at one distance between the two texts.
    stretches = matches.withColumn("shift", F.col("pos") - F.col("item_pos")).groupBy("doc_id", "item_id", "shift").agg(
        F.min("item_pos").alias("first"), F.max(F.col("item_pos") + F.col("width")).alias("end")
    )
    doc_slots = _slots(suspects, "doc_id", "slot_pos", "value")
    item_slots = _slots(items, "item_id", "item_slot", "item_value")
    paired = (
        stretches.join(item_slots, "item_id")
        .where((F.col("item_slot") >= F.col("first")) & (F.col("item_slot") < F.col("end")))
        .withColumn("slot_pos", F.col("item_slot") + F.col("shift"))
        .join(doc_slots, ["doc_id", "slot_pos"])
    )
    one_value = paired.groupBy("doc_id", "item_id", "shift", "item_value").agg(
        F.min("value").alias("least"), F.max("value").alias("most")
    )
    slots = one_value.groupBy("doc_id", "item_id", "shift").agg(
        F.max(F.col("least") != F.col("most")).alias("mixed"),
        F.sum((F.col("item_value") != F.col("most")).cast("int")).alias("changed"),
    )
    shifted = matches.withColumn("shift", F.col("pos") - F.col("item_pos"))
    consistent = shifted.join(slots, ["doc_id", "item_id", "shift"], "left").where(~F.coalesce("mixed", F.lit(False)))
    held = consistent.groupBy("doc_id", "item_id").agg(
        F.countDistinct("item_pos").alias("windows"),
        F.max("item_windows").alias("item_windows"),
        F.coalesce(F.max("changed"), F.lit(0)).cast("bigint").alias("changed_slots"),
    )
    coverage = F.col("windows") / F.col("item_windows")
    return held.where(coverage >= min_coverage).select("doc_id", "item_id", "windows", coverage.alias("coverage"), "changed_slots")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; columns stay as they are.

    Rows without id or text stay, and so do repeated rows that hold nothing.
    """
    held = cut_lineage(contaminated(documents, benchmark).select("doc_id").distinct())
    return documents.join(held, documents["doc_id"] == held["doc_id"], "left_anti")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
