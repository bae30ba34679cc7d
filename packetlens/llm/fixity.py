"""Find where two replicas of a web archive differ, by comparing hash trees.

Every archive file is a row of records at increasing offsets.  The records'
hashes are combined for each range of 64 KiB, and the ranges' hashes for ranges
256 times as wide, up to a root.  Replicas whose roots agree hold the same
bytes.  Where roots differ, only the ranges below them that differ are
followed, down to the damaged records.

Only hashes are shuffled and stored, never payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packetlens.session import cut_lineage

RANGE_BITS = (16, 24, 32, 40)  # widths of the tree's ranges, as powers of two

REPLICAS = ("original", "copy")
WORDS = range(4)


def _hash_sums() -> list[Column]:
    """Combined hash of a set of records: the sums of their hashes' 64-bit words.

    A sum needs no order and can be taken in parts, so no range is ever
    gathered in one task, whatever a damaged index says about it.
    """
    word = lambda i: F.conv(F.substring("digest", 1 + 16 * i, 16), 16, 10).cast("decimal(20,0)")
    return [F.count(F.lit(1)).alias("records"), *[F.sum(word(i)).alias(f"sum{i}") for i in WORDS]]


def record_digests(records: DataFrame, replica: str) -> DataFrame:
    """``replica, archive, offset, size, digest`` of each record; the digest covers offset and payload."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    place = F.coalesce(F.col("offset").cast("string"), F.lit("none"))
    return records.select(
        F.lit(replica).alias("replica"), F.col("archive").cast("string").alias("archive"), F.col("offset").cast("bigint").alias("offset"),
        F.octet_length(payload).cast("bigint").alias("size"),
        F.sha2(F.concat(place.cast("binary"), F.lit(b":"), F.sha2(payload, 256).cast("binary")), 256).alias("digest"),
    )


def _tree(digests: DataFrame) -> list[DataFrame]:
    """The tree's levels from the narrowest ranges up: ``replica, archive, node, digest``."""
    node = F.shiftright("offset", RANGE_BITS[0]).alias("node")
    sums = digests.groupBy("replica", "archive", node).agg(*_hash_sums())
    combined = F.sha2(F.concat_ws(",", "records", *[f"sum{i}" for i in WORDS]), 256)
    levels = [cut_lineage(sums.select("replica", "archive", "node", combined.alias("digest")))]
    for below, above in zip(RANGE_BITS, RANGE_BITS[1:]):
        # At most 2 ** (above - below) children each.
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        parent = levels[-1].groupBy("replica", "archive", F.shiftright("node", above - below).alias("parent")).agg(children.alias("children"))
        digest = F.sha2(F.to_json("children"), 256)
        levels.append(parent.select("replica", "archive", F.col("parent").alias("node"), digest.alias("digest")))
    return levels


def _differing(level: DataFrame) -> DataFrame:
    """Nodes that only one replica has, or that have two hashes."""
    sides = level.groupBy("archive", "node").agg(F.count(F.lit(1)).alias("sides"), F.min("digest").alias("least"), F.max("digest").alias("most"))
    return sides.where((F.col("sides") < 2) | (F.col("least") != F.col("most"))).select("archive", "node")


def _below(rows: DataFrame, nodes: DataFrame, position: Column) -> DataFrame:
    """Rows whose ``position`` lies in one of ``nodes``; a missing archive or position equals itself."""
    bad = nodes.select(F.col("archive").alias("bad_archive"), F.col("node").alias("bad_node"))
    return rows.join(bad, F.col("archive").eqNullSafe(F.col("bad_archive")) & position.eqNullSafe(F.col("bad_node")), "left_semi")


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """One row per place where two replicas differ.

    Both have ``archive``, ``offset`` and ``payload`` (string or binary); other
    columns are ignored.  Columns: ``archive, offset, status, original_size,
    copy_size``; ``status`` is ``missing`` (not in the copy), ``extra`` (only
    there) or ``altered``.

    A null payload counts as empty.  Records without archive or offset are
    compared together, as one place.  Repeated records have to be repeated in
    the copy as well.  Two empty or equal replicas give no rows.
    """
    digests = cut_lineage(record_digests(original, REPLICAS[0]).unionByName(record_digests(copy, REPLICAS[1])))
    levels = _tree(digests)
    bad = _differing(levels[-1])
    for level, step in zip(reversed(levels[:-1]), [b - a for a, b in zip(RANGE_BITS, RANGE_BITS[1:])][::-1]):
        bad = _differing(_below(level, bad, F.shiftright("node", step)))
    suspects = _below(digests, bad, F.shiftright("offset", RANGE_BITS[0]))

    sides = suspects.groupBy("archive", "offset", "replica").agg(F.sum("size").alias("size"), *_hash_sums())
    same = F.struct("records", *[f"sum{i}" for i in WORDS])
    side = lambda name, value: F.max(F.when(F.col("replica") == name, value))
    places = sides.groupBy("archive", "offset").agg(
        side(REPLICAS[0], same).alias("a"), side(REPLICAS[1], same).alias("b"),
        side(REPLICAS[0], F.col("size")).alias("original_size"), side(REPLICAS[1], F.col("size")).alias("copy_size"),
    )
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("altered")
    return places.where(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "offset", status.alias("status"), "original_size", "copy_size")
