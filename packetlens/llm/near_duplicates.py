"""Group near-duplicate texts by MinHash, with sequential Bayesian verification.

Two texts are linked if the Jaccard similarity of their word shingles reaches a
threshold; groups are the connected components of these links.

* Each text gets a MinHash signature.  Texts that agree in a whole band of it
  are candidates; the number of bands follows from the threshold and from the
  share of links that may be missed.
* Signatures of candidates are compared batch by batch.  After each batch the
  posterior probability of reaching the threshold decides whether a pair goes on.
* Survivors are verified on their full shingle sets.

Texts with equal words are one text to all of this.  In each band's buckets
texts are first compared with one leader, which joins large groups by a number
of links that grows with the texts, not with their pairs.  Then, in every bucket
in which separate groups still meet, texts of different groups are compared, in
blocks, so no link that joins groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from packetlens.llm.batches import small_batches
from packetlens.llm.components import connected_components
from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

ROWS_PER_BAND = 5
BLOCK_TEXTS = 512  # texts of a bucket that are compared at once
LONG_TEXT = 1 << 14  # shingles; a longer text counts as several, so a block has a bounded size


@dataclass(frozen=True)
class Similarity:
    """What counts as near: ``shared >= percent / 100`` of all shingles of ``words`` words.

    ``miss`` is the probability at which a pair right at the threshold may be
    lost, by banding and by pruning each.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-6
    batch: int = 25

    @cached_property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log1p(-((self.percent / 100) ** ROWS_PER_BAND)))

    @cached_property
    def hashes(self) -> int:
        return self.bands * ROWS_PER_BAND

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Matches a pair needs after each batch for its posterior to reach ``miss``.

        The prior is uniform, so after ``m`` matches of ``n`` the similarity
        has the density of Beta(m + 1, n - m + 1).
        """
        grid = (np.arange(4000) + 0.5) / 4000
        needed = {}
        for n in [*range(self.batch, self.hashes, self.batch), self.hashes]:
            for m in range(n + 1):
                logs = m * np.log(grid) + (n - m) * np.log1p(-grid)
                density = np.exp(logs - logs.max())
                if density[grid >= self.percent / 100].sum() / density.sum() >= self.miss:
                    break
            needed[n] = m
        return needed

    def is_near(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Whether two shingle sets reach the threshold."""
        return self.reached(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))

    def reached(self, shared, size_a, size_b):
        """The same from the number of shared shingles, for numbers or arrays."""
        return 100 * shared >= self.percent * (size_a + size_b - shared)

    def may_be_near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which rows of two signature matrices survive all batches."""
        alive, matches, at = np.arange(len(a)), np.zeros(len(a), int), 0
        for n, needed in self.least_matches.items():
            matches = matches + (a[alive, at:n] == b[alive, at:n]).sum(1)
            keep = matches >= needed
            alive, matches, at = alive[keep], matches[keep], n
        out = np.zeros(len(a), bool)
        out[alive] = True
        return out


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or "").encode("utf8", "surrogatepass").lower().split()


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Distinct 64-bit hashes of all runs of ``width`` words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ hashes[i : len(words) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


class Signer:
    """MinHash signatures: the least of each of ``count`` random linear functions of the shingles."""

    def __init__(self, count: int):
        rng = np.random.default_rng(20)
        self.factors = (rng.integers(0, 1 << 32, count, np.uint32) | np.uint32(1))[:, None]
        self.shifts = rng.integers(0, 1 << 32, count, np.uint32)[:, None]

    def sign(self, runs: np.ndarray) -> np.ndarray:
        low, least = (runs >> np.uint64(32)).astype(np.uint32), None
        for at in range(0, len(low), 4096):  # bounded memory for long texts
            part = (self.factors * low[at : at + 4096] + self.shifts).min(1)
            least = part if least is None else np.minimum(least, part)
        return least


def _signatures(texts: DataFrame, near: Similarity) -> DataFrame:
    """``doc_id, same`` (a digest of the words), ``n_shingles`` and ``signature``, null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(near.hashes)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part, same, counts, signatures = batch.slice(at, 1000), [], [], []
                for text in part["text"]:
                    words = words_of(text.as_py())
                    runs = shingles(words, near.words)
                    counts.append(len(runs))
                    same.append(xxhash.xxh3_128_digest(b" ".join(words)) if words else None)
                    signatures.append(signer.sign(runs).tobytes() if words else None)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(same, pa.binary()), pa.array(counts, pa.int64()), pa.array(signatures, pa.binary())], names=["doc_id", "same", "n_shingles", "signature"])

    return texts.mapInArrow(sign, "doc_id bigint, same binary, n_shingles bigint, signature binary")


def _matrix(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, width)


def _verified(pairs: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    """Pairs ``a, b`` whose full shingle sets are similar enough."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, last, first = [], None, None
            for a, left, right in zip(batch["a"].to_pylist(), batch["left"], batch["right"]):
                if a != last:
                    last, first = a, shingles(words_of(left.as_py()), near.words)
                second = shingles(words_of(right.as_py()), near.words)
                keep.append(near.is_near(first, second))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right"))
    return cut_lineage(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(verify, "a bigint, b bigint"))


def _leader_pairs(members: DataFrame, signed: DataFrame, near: Similarity) -> DataFrame:
    """For each text the bucket leader whose signature it matches best, if that may be near."""
    # Each bucket draws its leader by hash, so a group's leaders differ between bands.
    draw = F.struct(F.xxhash64("doc_id", "band"), F.col("doc_id").alias("id"))
    leaders = members.groupBy("band", "bucket").agg(F.min(draw)["id"].alias("leader"))
    pairs = members.join(leaders, ["band", "bucket"]).where(F.col("doc_id") != F.col("leader")).select("doc_id", "leader").distinct()
    other = signed.select(F.col("doc_id").alias("leader"), F.col("signature").alias("leader_signature"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _matrix(batch["signature"], near.hashes), _matrix(batch["leader_signature"], near.hashes)
            matches = pa.array((a == b).sum(1).astype(np.int32))
            scored = pa.RecordBatch.from_arrays([batch["doc_id"], batch["leader"], matches], names=["doc_id", "leader", "matches"])
            yield scored.filter(pa.array(near.may_be_near(a, b)))

    compared = pairs.join(signed.select("doc_id", "signature"), "doc_id").join(other, "leader").select("doc_id", "leader", "signature", "leader_signature")
    scored = compared.mapInArrow(compare, "doc_id bigint, leader bigint, matches int")
    best = scored.groupBy("doc_id").agg(F.max(F.struct("matches", "leader"))["leader"].alias("b"))
    return best.select(F.col("doc_id").alias("a"), "b")


def _shingle_sets(texts: DataFrame, near: Similarity) -> DataFrame:
    """``doc_id, runs``: the shingle hashes of each text, in order, as bytes."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [shingles(words_of(t.as_py()), near.words).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.binary())], names=["doc_id", "runs"])

    return texts.mapInArrow(gather, "doc_id bigint, runs binary")


def _block_texts(row, near: Similarity) -> dict[str, np.ndarray]:
    field = row.values.field
    texts = {n: field(n).to_numpy(zero_copy_only=False) for n in ("doc_id", "group", "visitor")}
    return texts | {"signature": _matrix(field("signature"), near.hashes)}


def _candidates(texts: dict[str, np.ndarray], i: int, residents: np.ndarray, group: np.ndarray, band: int, near: Similarity) -> np.ndarray:
    """Places among ``residents`` of texts from other groups that may be near text ``i``.

    A pair that already met in an earlier band is left to that band.
    """
    signatures = texts["signature"]
    others = np.flatnonzero(group[residents] != group[i])
    others = others[near.may_be_near(np.broadcast_to(signatures[i], (len(others), near.hashes)), signatures[residents[others]])]
    same = signatures[residents[others]] == signatures[i]
    return others[same.reshape(len(others), near.bands, ROWS_PER_BAND).all(2).argmax(1) == band]


def _partners(near: Similarity):
    """Of each block, the texts that may be near one of another group."""
    columns = ["band", "bucket", "block", "visit"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch["texts"]):
                texts = _block_texts(row, near)
                residents, has = np.flatnonzero(~texts["visitor"]), np.zeros(len(texts["doc_id"]), bool)
                for i in np.flatnonzero(texts["visitor"]):
                    found = _candidates(texts, i, residents, texts["group"], batch["band"][at].as_py(), near)
                    has[i] |= len(found) > 0
                    has[residents[found]] = True
                if has.any():
                    place = [pa.array([batch[c][at].as_py()] * int(has.sum()), batch[c].type) for c in columns]
                    yield pa.RecordBatch.from_arrays([*place, *[pa.array(texts[n][has]) for n in ("doc_id", "group", "visitor")]], names=[*columns, "doc_id", "group", "visitor"])

    return find


def _links_between(texts: dict[str, np.ndarray], band: int, near: Similarity) -> list[tuple[int, int]]:
    """Verified links that join groups, between the visitors and the residents of one block.

    Groups that are found to be linked count as one from then on.
    """
    ids, runs = texts["doc_id"], texts["runs"]
    group, found, flags = texts["group"].copy(), [], None
    residents, visitors = np.flatnonzero(~texts["visitor"]), np.flatnonzero(texts["visitor"])
    sizes = np.array([len(r) for r in runs])
    for i in visitors:
        others = _candidates(texts, i, residents, group, band, near)
        if not len(others):
            continue
        if flags is None:  # shingles of the residents, one text after the other
            known, codes = np.unique(np.concatenate([runs[r] for r in residents]), return_inverse=True)
            starts, flags = np.cumsum(sizes[residents]) - sizes[residents], np.zeros(len(known), bool)
        flags[:] = False
        flags[np.searchsorted(known, np.intersect1d(runs[i], known, assume_unique=True))] = True
        shared = np.add.reduceat(flags[codes], starts, dtype=np.int64)[others]
        for j in residents[others[near.reached(shared, sizes[i], sizes[residents[others]])]]:
            if group[i] != group[j]:
                found.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return found


def _links_between_groups(members: DataFrame, groups: DataFrame, signed: DataFrame, texts: DataFrame, near: Similarity) -> DataFrame:
    """Links ``a, b`` between texts of different groups that share a bucket."""
    grouped = cut_lineage(members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"))
    sizes = grouped.groupBy("band", "bucket", "group").agg(F.sum("weight").alias("texts"))
    blocks = lambda texts: F.ceil(texts / BLOCK_TEXTS).cast("int")
    mixed = sizes.groupBy("band", "bucket").agg(
        F.max(F.struct("texts", "group"))["group"].alias("main"), F.count(F.lit(1)).alias("groups"),
        blocks(F.sum("texts")).alias("blocks"), blocks(F.sum("texts") - F.max("texts")).alias("visits"),
    ).where("groups > 1")
    placed = cut_lineage(grouped.join(mixed, ["band", "bucket"]))

    # Every pair from two groups has a text outside the bucket's main group.
    # Only such texts visit all blocks; the main group, which may be huge, stays.
    own = lambda count: F.pmod(F.xxhash64("doc_id"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    residents = placed.select("band", "bucket", "doc_id", "group", F.lit(False).alias("visitor"), own("blocks").alias("block"), every("visits").alias("visit"))
    visitors = placed.where("group != main").select("band", "bucket", "doc_id", "group", F.lit(True).alias("visitor"), every("blocks").alias("block"), own("visits").alias("visit"))
    place = ["band", "bucket", "block", "visit"]

    # Signatures alone show which texts have a partner in a block.  Only these
    # send their shingles there, which are many times as large.
    signature = signed.select("doc_id", "signature")
    short = F.struct("doc_id", "group", "visitor", "signature")
    meeting = residents.unionByName(visitors).join(signature, "doc_id").groupBy(*place).agg(F.collect_list(short).alias("texts"))
    partners = cut_lineage(meeting.mapInArrow(_partners(near), "band int, bucket bigint, block int, visit int, doc_id bigint, group bigint, visitor boolean"))

    involved = partners.select("doc_id").distinct()
    material = signature.join(_shingle_sets(texts.join(involved, "doc_id", "left_semi"), near), "doc_id")
    text = F.struct("doc_id", "group", "visitor", "signature", "runs")
    meeting = partners.join(material, "doc_id").groupBy(*place).agg(F.collect_list(text).alias("texts"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for band, row in zip(batch["band"].to_pylist(), batch["texts"]):
                texts = _block_texts(row, near)
                texts["runs"] = [np.frombuffer(r, np.uint64) for r in row.values.field("runs").to_pylist()]
                found += _links_between(texts, band, near)
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return meeting.select("band", "texts").mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every document.

    ``documents`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored.  ``component_id`` is the smallest id of the document's group, and
    ``kept`` marks the document with that id.  Texts that are null or hold no
    words are similar to nothing.  Rows with one id are taken as one document
    if their words agree; rows without id are groups of their own, with a null
    ``component_id``, and kept.  An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    with small_batches(documents.sparkSession):
        signed = cut_lineage(_signatures(texts, near))
        # Texts with equal words are represented by their smallest id.
        alone = F.when(F.col("same").isNull(), F.col("doc_id"))
        chosen = cut_lineage(signed.where("same is not null").groupBy("same").agg(F.min("doc_id").alias("first"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")).where("first is not null"))
        weight = F.ceil(F.col("n_shingles") / LONG_TEXT).cast("int").alias("weight")
        distinct = chosen.select(F.col("first").alias("doc_id"), "signature", weight)
        members = _bucket_members(distinct, near)

        links = _verified(_leader_pairs(members, distinct, near), texts, near)
        groups = connected_components(links)
        more = _links_between_groups(members, groups, distinct, texts, near)
        groups = connected_components(links.unionByName(more))

    named = chosen.select("same", "first").join(groups.withColumnRenamed("doc_id", "first"), "first", "left").select("same", F.coalesce("component_id", "first").alias("component_id"))
    joined = signed.select("doc_id", "same", "n_shingles").join(named, "same", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", alone, "doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _bucket_members(signed: DataFrame, near: Similarity) -> DataFrame:
    """``band, bucket, doc_id, weight`` for all buckets that hold several texts."""
    width = 4 * ROWS_PER_BAND
    band = lambda i: F.struct(i.alias("band"), F.xxhash64(F.substring("signature", i * width + 1, F.lit(width))).alias("bucket"))
    rows = cut_lineage(signed.select("doc_id", "weight", F.inline(F.transform(F.sequence(F.lit(0), F.lit(near.bands - 1)), band))))
    shared = rows.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("band", "bucket")
    return cut_lineage(rows.join(shared, ["band", "bucket"]))


def drop_near_duplicates(documents: DataFrame, near: Similarity = Similarity()) -> DataFrame:
    """``documents`` with one row kept of each near-duplicate group; columns stay as they are.

    Rows without id, and texts without words, all stay.  So do all rows of the id
    that is kept.
    """
    dropped = cut_lineage(near_duplicate_groups(documents, near).where(~F.col("kept")).select("doc_id"))
    return documents.join(dropped, documents["doc_id"] == dropped["doc_id"], "left_anti")


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: shingles of three words, similarity of 85 per cent."""
    return near_duplicate_groups(read_table(spark, base_dir, "documents"), Similarity(words=3, percent=85))
