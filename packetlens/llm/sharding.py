"""Stable assignment of rows to shards by jump consistent hashing.

The shard of a row depends on its key and the shard count alone: no ring or
lookup table is kept.  When a shard is appended, a row either stays where it is
or moves to the new shard, and about one row in ``n + 1`` moves.

Everything is built-in expressions.  Spark checks integer overflow, so the
64-bit generator of the method is carried as two 32-bit halves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

MULTIPLIER = 2862933555777941757  # of the 64-bit linear congruential generator
MASK32 = 0xFFFFFFFF
SHORT_WALK = 64  # jumps; a walk over n shards takes about ln(n)

SHARDS = 8


def _low32(x: Column) -> Column:
    return x.bitwiseAND(F.lit(MASK32))


def _next_state(hi: Column, lo: Column) -> tuple[Column, Column]:
    """``state * MULTIPLIER + 1`` modulo 2**64; no intermediate value exceeds 63 bits."""
    m1, m0 = MULTIPLIER >> 32, MULTIPLIER & MASK32
    upper = lo * (m0 >> 16)
    low = lo * (m0 & 0xFFFF) + 1 + F.shiftleft(upper.bitwiseAND(F.lit(0xFFFF)), 16)
    high = (
        F.shiftright(low, 32)
        + F.shiftright(upper, 16)
        + _low32(lo * m1)
        + hi * (m0 & 0xFFFF)
        + F.shiftleft((hi * (m0 >> 16)).bitwiseAND(F.lit(0xFFFF)), 16)
    )
    return _low32(high), _low32(low)


def _walk(start: Column, shards: int, jumps: int) -> Column:
    """Take up to ``jumps`` jumps; the state stops changing once a jump would leave the shards."""

    def landing(s: Column) -> Column:
        scale = F.lit(float(1 << 31)) / (F.shiftright(s["hi"], 1) + 1).cast("double")
        return F.floor((s["shard"] + 1).cast("double") * scale)

    def step(s: Column, _: Column) -> Column:
        hi, lo = _next_state(s["hi"], s["lo"])
        moved = F.struct(hi.alias("hi"), lo.alias("lo"), landing(s).alias("shard"))
        return F.when(landing(s) < shards, moved).otherwise(s)

    return F.aggregate(F.sequence(F.lit(1), F.lit(jumps)), start, step)


def jump_shard(key_hash: Column, shards: int) -> Column:
    """Shard (int, 0 to ``shards - 1``) of a 64-bit key hash; null for a null hash."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    hi, lo = _next_state(_low32(F.shiftrightunsigned(key_hash, 32)), _low32(key_hash))
    start = F.struct(hi.alias("hi"), lo.alias("lo"), F.lit(0).cast("bigint").alias("shard"))
    end = _walk(start, shards, min(shards, SHORT_WALK))
    if shards > SHORT_WALK:
        # A longer walk is possible, if hardly ever seen.  Walking on from a
        # finished state changes nothing, so only unfinished rows pay for it.
        hi1 = F.shiftright(end["hi"], 1) + 1
        unfinished = F.floor((end["shard"] + 1).cast("double") * (F.lit(float(1 << 31)) / hi1.cast("double"))) < shards
        end = F.when(unfinished, _walk(end, shards, shards)).otherwise(end)
    return end["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, content: str | None = None) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps, in input order.
    Rows without a key go by the hash of their ``content`` column, so that they
    spread; without that column they share one shard.  Rows with equal keys
    share a shard and get slots of their own.  An empty table gives no rows.
    Columns of ``rows`` named like the three new ones are replaced.
    """
    hashed = F.xxhash64(F.col(key)) if content is None else F.when(F.col(key).isNull(), F.xxhash64(F.col(content))).otherwise(F.xxhash64(F.col(key)))
    kept = [c for c in rows.columns if c not in ("shard", "grown_shard", "slot")]
    placed = rows.select(
        *kept,
        jump_shard(hashed, shards).alias("shard"),
        jump_shard(hashed, shards + 1).alias("grown_shard"),
        F.monotonically_increasing_id().alias("slot"),
    )
    return number_slots(cut_lineage(placed))


def number_slots(placed: DataFrame) -> DataFrame:
    """Turn ``slot``, an increasing input position, into gapless numbers within each shard.

    Two passes: rows are numbered within (shard, input part), and the parts'
    row counts are summed up to each part's first number.  An input part is as
    large as one read split, whatever the shard's size.
    """
    part = F.shiftright("slot", 33).alias("__part")
    counts = placed.groupBy("shard", part).agg(F.count(F.lit(1)).alias("__rows"))
    before = W.partitionBy("shard").orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    first = counts.select("shard", "__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__first"))
    within = F.row_number().over(W.partitionBy("shard", "__part").orderBy("slot")) - 1
    numbered = placed.withColumn("__part", part).withColumn("slot", within)
    joined = numbered.join(first, ["shard", "__part"])
    return joined.withColumn("slot", F.col("slot") + F.col("__first")).select(*placed.columns)


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard of every document by its id: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = assign_shards(documents, "doc_id", SHARDS, content="text_crc32")
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
