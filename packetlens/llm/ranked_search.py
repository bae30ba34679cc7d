"""Exact ranked search: the best documents for each item of a query set, over all documents.

Documents are reduced to the terms that some item asks for, so what is stored
and searched is small compared with the texts.  Each task then searches its
documents in blocks.  In a block every term has a list of the documents that
hold it, with the score that it adds there (its impact), and a sparse table that
gives the greatest impact between any two places of the list in one step.

For an item, the sum of its terms' greatest impacts bounds the score of any
document in an interval.  The interval with the highest bound is opened first: it
is split at the document with the greatest single impact, which is scored.  The
search ends when no bound reaches the scores that are already found.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.llm.batches import small_batches
from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

# Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A-Z are lower-cased.
_BREAKS = bytes(b for b in range(128) if not chr(b).isalnum())
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_FOLD = bytes.maketrans(_BREAKS + _UPPER, b" " * len(_BREAKS) + _UPPER.lower())

PIECE_BYTES = 1 << 20  # of a text that is split into terms at once
TERMS_AT_ONCE = 500_000  # of the query set that tasks hold in memory
BLOCK_POSTINGS = 1 << 18  # list entries that a task searches at once
OPENED_AT_ONCE = 32  # intervals

BEST = 10

POSTINGS = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
FOUND = "item int, doc_id bigint, score bigint"


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    folded, start = text.translate(_FOLD), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE_BYTES)
        end = len(folded) if end < 0 else end
        yield folded[start:end].split()
        start = end


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of each item; rows with one id form one item."""

    def split(batches):
        for batch in batches:
            rows = [(i, t) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for t in set().union(*text_terms(text or b""))]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows], pa.int64()), pa.array([t for _, t in rows], pa.binary())], ["item_id", "term"])

    return items.select(F.col("item_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(split, "item_id bigint, term binary").distinct()


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document with at least one term: all its terms counted as ``length``, and how often it holds those in ``numbers``."""

    def count(batches):
        for batch in batches:
            ids, lengths, terms, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held = Counter()
                length = 0
                for piece in text_terms(text.as_py() or b""):
                    length += len(piece)
                    held.update(filter(numbers.__contains__, piece))
                if length:
                    ids.append(doc_id)
                    lengths.append(length)
                    terms.append([numbers[t] for t in held])
                    counts.append(list(held.values()))
            arrays = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "length", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).where("doc_id IS NOT NULL").mapInArrow(count, POSTINGS)


class Block:
    """The posting lists of some documents, one after the other, and one sparse table over all of them."""

    def __init__(self, doc_ids: np.ndarray, docs: np.ndarray, terms: np.ndarray, impacts: np.ndarray, term_total: int):
        """``docs`` are places in the ascending ``doc_ids``."""
        order = np.lexsort((docs, terms))
        self.doc_ids, self.size = doc_ids, len(doc_ids)
        self.keys, self.impacts = terms[order] * self.size + docs[order], impacts[order]
        self.bounds = np.searchsorted(self.keys, np.arange(term_total + 1) * self.size)
        # The greatest value of a range names its first document of greatest impact.
        levels = [self.impacts * self.size + (self.size - 1 - docs[order])]
        longest = int(np.diff(self.bounds).max(initial=1))
        for level in range(1, longest.bit_length()):
            below, half = levels[-1], 1 << (level - 1)
            # Ranges that leave their list are filled too, but never asked for.
            levels.append(np.concatenate([np.maximum(below[:-half], below[half:]), below[-half:]]))
        self.table = np.stack(levels)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The greatest value of each list between two places; -1 where there is none."""
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        last = np.maximum(high - (1 << level), 0)
        return np.where(high > low, np.maximum(self.table[level, np.minimum(low, len(self.keys) - 1)], self.table[level, last]), -1)

    def search(self, terms: np.ndarray, found: list[tuple[int, int]], best: int) -> None:
        """Add the item's documents to ``found``, (negative score, id) in order, and keep the ``best`` first."""
        terms = terms[self.bounds[terms] < self.bounds[terms + 1]]
        if not len(terms):
            return
        lists, waiting, serial = terms * self.size, [], 0

        def reachable(bound: int, first: int) -> bool:
            return bound > 0 and (len(found) < best or (first < self.size and (-bound, self.doc_ids[first]) < found[-1]))

        def add(low: np.ndarray, high: np.ndarray, firsts: np.ndarray) -> None:
            nonlocal serial
            tops = self.greatest(low, high)
            sums = np.where(tops < 0, 0, tops // self.size).sum(axis=1)
            peaks = self.size - 1 - tops.max(axis=1) % self.size
            for i, (bound, first, peak) in enumerate(zip(sums.tolist(), firsts.tolist(), peaks.tolist())):
                if reachable(bound, first):
                    serial += 1
                    heapq.heappush(waiting, (-bound, first, serial, peak, low[i], high[i]))

        add(self.bounds[terms][None], self.bounds[terms + 1][None], np.zeros(1, np.int64))
        while waiting and reachable(-waiting[0][0], waiting[0][1]):
            opened = [heapq.heappop(waiting) for _ in range(min(OPENED_AT_ONCE, len(waiting)))]
            firsts, peaks = np.array([o[1] for o in opened]), np.array([o[3] for o in opened])
            low, high = np.stack([o[4] for o in opened]), np.stack([o[5] for o in opened])
            wanted = lists + peaks[:, None]
            place = np.clip(np.searchsorted(self.keys, wanted), low, high)
            at = np.minimum(place, len(self.keys) - 1)
            held = (place < high) & (self.keys[at] == wanted)
            scores = np.where(held, self.impacts[at], 0).sum(axis=1)
            found.extend((-s, self.doc_ids[p]) for s, p in zip(scores.tolist(), peaks.tolist()) if s > 0)
            found.sort()
            del found[best:]
            add(np.concatenate([low, place + held]), np.concatenate([place, high]), np.concatenate([firsts, peaks + 1]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of ``POSTINGS`` in tables of about ``BLOCK_POSTINGS`` list entries."""
    held, entries = [], 0
    for batch in batches:
        held.append(batch)
        entries += len(batch.column(2).flatten())
        if entries >= BLOCK_POSTINGS:
            yield pa.Table.from_batches(held)
            held, entries = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _searcher(items: list[np.ndarray], weights: np.ndarray, documents: int, total_length: int, best: int):
    def run(batches):
        found: list[list[tuple[int, int]]] = [[] for _ in items]
        for table in _blocks(batches):
            table = table.sort_by("doc_id").combine_chunks()
            lists = table.column("terms").combine_chunks()
            if not len(lists.flatten()):
                continue
            docs = np.repeat(np.arange(len(table)), np.diff(lists.offsets.to_numpy()))
            terms = lists.flatten().to_numpy().astype(np.int64)
            counts = table.column("counts").combine_chunks().flatten().to_numpy().astype(np.int64)
            # Python's integers, as the product may exceed 64 bits.
            spread = np.array([10 + 90 * n * documents // total_length for n in table.column("length").to_pylist()])[docs]
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * spread))
            block = Block(np.array(table.column("doc_id").to_pylist(), dtype=object), docs, terms, impacts, len(weights))
            for asked, kept in zip(items, found):
                block.search(asked, kept, best)
        rows = [(i, doc_id, -score) for i, kept in enumerate(found) for score, doc_id in kept]
        arrays = [pa.array([r[n] for r in rows], kind) for n, kind in enumerate([pa.int32(), pa.int64(), pa.int64()])]
        yield pa.RecordBatch.from_arrays(arrays, ["item", "doc_id", "score"])

    return run


def _search(documents: DataFrame, entries: DataFrame, best: int) -> DataFrame:
    """Search all documents for the items of ``entries`` (``item_id, term``), whose terms fit in memory."""
    spark = documents.sparkSession
    rows = entries.toArrow().to_pydict()
    numbers = {t: n for n, t in enumerate(sorted(set(rows["term"])))}
    asked: dict[int | None, list[int]] = {}
    for item_id, term in zip(rows["item_id"], rows["term"]):
        asked.setdefault(item_id, []).append(numbers[term])

    with small_batches(spark):
        postings = cut_lineage(term_counts(documents, numbers))
    total = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    held_by = {r.term: r["count"] for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * held_by.get(n, 0) + 1))) for n in range(len(numbers))], dtype=np.int64)

    search = _searcher([np.array(sorted(t)) for t in asked.values()], weights, total[0], total[1] or 1, best)
    candidates = postings.mapInArrow(search, FOUND)
    ranked = candidates.withColumn("rank", F.row_number().over(W.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= best)
    names = spark.createDataFrame(list(enumerate(asked)), "item int, item_id bigint")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_search(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each item: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id`` (a whole number) and ``text``, ``items`` has
    ``item_id`` and ``text``; other columns are ignored.  A term's weight falls
    with the number of documents that hold it, and what it adds to a score rises
    with its count and falls with the document's length.  Equal scores go by id.

    Texts of any length count in full.  Null and empty texts have no terms, and
    documents without id take no part.  Repeated documents are ranked one by one.
    Items that share an id, or have none, are one item with all their terms.
    Items that no document shares a term with, and empty tables, give no rows.

    Query sets with more than ``TERMS_AT_ONCE`` terms are searched in parts, each
    over all documents.
    """
    entries = cut_lineage(item_terms(items))
    parts = entries.count() // TERMS_AT_ONCE + 1
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    results = [_search(documents, entries.where(part == p), best) for p in range(parts)]
    while len(results) > 1:
        results = [a.union(b) for a, b in zip(results[::2], results[1::2])] + results[len(results) // 2 * 2 :]
    return results[0]


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
