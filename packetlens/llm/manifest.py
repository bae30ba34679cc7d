"""A manifest of a dataset: one hash for the whole, and a proof for every row.

Each row is hashed to a leaf.  In every group of rows (here a language) pairs of
neighbouring hashes are hashed again, up to the group's root; the groups' roots
are joined in the same way.  A row's proof is the list of hashes that it was
joined with on its way up.  With the proof and the final root, anyone can check a
single row without the rest of the dataset.

A group of any size is worked on in blocks of 1,024 neighbouring hashes.  Blocks
are reduced to one hash each, these again in blocks, until one is left.  The way
back hands every block the outer hashes that it needs: both are brought together
by block, where the task reduces the block again, joins inner and outer hashes
to proofs, and folds them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

BLOCK_BITS = 10  # a block has up to 1 << BLOCK_BITS nodes

# A node has a place among the ``of`` nodes of its tree's level.
NODE = "tree string, at bigint, of bigint, node string"
# A proof names, from the bottom up, the neighbour that a node is hashed with:
# "<" or ">" (it stands before or after), then its hash; "" if there is none.
PATH = f"{NODE}, path array<string>"

PROOF = "id string, leaf string, checked string, tree string, proof_sha256 string, folded_root string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def row_hash(*columns: Column) -> Column:
    """Hash of a row's values, each with its length; null differs from every value."""
    encoded = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*[encoded(c.cast("string")) for c in columns]), 256)


def levels(nodes: list[str], of: int, bits: int) -> list[list[str]]:
    """A block's nodes and all levels above them: to one node, or the full height if its tree has more blocks."""
    out = [nodes]
    while len(out) <= bits if of > 1 << bits else len(out[-1]) > 1:
        below = out[-1]
        out.append([sha256("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return out


def paths(block: list[list[str]]) -> Iterator[list[str]]:
    """The proof of each of a block's nodes within the block."""
    for at in range(len(block[0])):
        path = []
        for level in block[:-1]:
            other = at ^ 1
            path.append("" if other >= len(level) else (">" if other > at else "<") + level[other])
            at >>= 1
        yield path


def fold(node: str, path: list[str]) -> str:
    """The root that a node and its proof lead to."""
    for step in path:
        node = sha256(step[1:] + node if step[:1] == "<" else node + step[1:])
    return node


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place in their ``tree`` from 0, and ``of``, the tree's rows.

    Rows are sorted across tasks, so a large tree is spread over many.  The rows
    of each tree are then counted per task, and the counts summed up.
    """
    placed = cut_lineage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", 33).alias("part")
    counts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = W.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("of"))
    joined = placed.withColumn("part", part).join(starts, ["tree", "part"])
    return joined.withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift")


def _block(bits: int) -> Column:
    return F.shiftright("at", bits).alias("block")


def reduced(nodes: DataFrame, bits: int) -> DataFrame:
    """One node for each block of ``nodes``."""

    def reduce(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        of = int(block["of"].iloc[0])
        top = levels(block.sort_values("at")["node"].tolist(), of, bits)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [int(key[1])], "of": [-(-of >> bits)], "node": [top]})

    return nodes.select("tree", "at", "of", "node").groupBy("tree", _block(bits)).applyInPandas(reduce, NODE)


def _outer_side(outer: DataFrame):
    """``outer`` holds, per node of the level above, the path from there on; it is grouped as the blocks are."""
    return outer.select("tree", "at", "path").groupBy("tree", F.col("at").alias("block"))


def with_paths(nodes: DataFrame, outer: DataFrame, bits: int) -> DataFrame:
    """``nodes`` with their proofs up to where the paths of ``outer`` end."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        rest = list(above["path"].iloc[0])
        inner = paths(levels(block["node"].tolist(), int(block["of"].iloc[0]), bits))
        return block.assign(path=[path + rest for path in inner])

    return nodes.select("tree", "at", "of", "node").groupBy("tree", _block(bits)).cogroup(_outer_side(outer)).applyInPandas(join, PATH)


def _height(nodes: DataFrame, bits: int) -> int:
    """How often blocks have to be reduced until each tree has one node."""
    most, height = nodes.agg(F.max("of")).first()[0] or 1, 1
    while most > 1 << bits:
        most, height = -(-most >> bits), height + 1
    return height


def climb(nodes: DataFrame, bits: int) -> list[DataFrame]:
    """``nodes`` and the levels above them, up to one root for each tree."""
    out = [nodes]
    for _ in range(_height(nodes, bits)):
        out.append(cut_lineage(reduced(out[-1], bits)))
    return out


def descend(above: list[DataFrame], outer: DataFrame, bits: int) -> DataFrame:
    """Paths of the lowest of the levels ``above``, from the paths of its roots (``outer``)."""
    for nodes in reversed(above[:-1]):
        outer = cut_lineage(with_paths(nodes, outer, bits))
    return outer


def proofs(leaves: DataFrame, outer: DataFrame, bits: int) -> DataFrame:
    """Proof hash and folded root of every leaf, from the paths of its block's root."""

    def prove(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        rest = list(above["path"].iloc[0])
        inner = [path + rest for path in paths(levels(block["node"].tolist(), int(block["of"].iloc[0]), bits))]
        return pd.DataFrame({
            "id": block["id"], "leaf": block["node"], "checked": block["checked"], "tree": block["tree"],
            "proof_sha256": [sha256("".join(step[1:] for step in path)) for path in inner],
            "folded_root": [fold(node, path) for node, path in zip(block["checked"], inner)],
        })

    # As text, since pandas would turn whole numbers beside nulls into floats.
    named = leaves.withColumn("id", F.col("id").cast("string"))
    proved = named.groupBy("tree", _block(bits)).cogroup(_outer_side(outer)).applyInPandas(prove, PROOF)
    return proved.withColumn("id", F.col("id").cast(leaves.schema["id"].dataType))


def build_manifest(rows: DataFrame, bits: int = BLOCK_BITS) -> DataFrame:
    """Leaf, group root, root and proof of every row, and whether a copy of the row agrees with them.

    ``rows`` has ``id`` (rows of a group are ordered by it), ``group`` (a string;
    groups are ordered by their bytes, null first), ``leaf`` (the row's hash) and
    ``checked`` (the hash of the copy to be checked).  Other columns are ignored.

    Columns: ``id, leaf, subroot, root, proof_sha256, folded_root, verified``.
    Null ids come first; rows with equal ids are ordered by leaf, so repeated
    rows change the root but their order does not.  A group of one row has its
    leaf as root, and so has a table of one row.  An empty table gives no rows.
    """
    spark = rows.sparkSession
    # "" sorts before "=" and any name after it, so null needs no case of its own.
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit("")).alias("tree")
    kept = cut_lineage(rows.select("id", tree, F.col("leaf").alias("node"), "checked"))
    leaves = cut_lineage(numbered(kept, "id", "node", "checked"))
    groups = climb(leaves, bits)

    # The groups' roots are the leaves of one more tree.
    subroots = groups[-1].select(F.lit("all").alias("tree"), F.col("tree").alias("name"), "node")
    subroots = cut_lineage(numbered(subroots, "name"))
    whole = climb(subroots, bits)
    top = whole[-1].withColumn("path", F.array().cast("array<string>"))
    named = descend(whole, top, bits).join(subroots.select("at", "name"), "at")
    outer = cut_lineage(named.select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path"))
    outer = descend(groups[1:], outer, bits)

    root = whole[-1].select(F.col("node").alias("root"))
    result = proofs(leaves, outer, bits)
    roots = subroots.select(F.col("name").alias("tree"), F.col("node").alias("subroot"))
    only = root.first()
    return result.join(roots, "tree").select(
        "id", "leaf", "subroot", F.lit(only.root if only else None).cast("string").alias("root"),
        "proof_sha256", "folded_root", F.col("folded_root").eqNullSafe(F.lit(only.root if only else None)).alias("verified"),
    )


def checked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest of all documents by language, checked against a copy in which some rows state a wrong length.

    The copy differs where 7 divides the checksum of the id: ``n_chars`` is one
    too high there.
    """
    documents = read_table(spark, base_dir, "documents")
    hashed = lambda n_chars: row_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    n_chars = F.col("n_chars").cast("bigint")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    leaf = hashed(n_chars)
    rows = documents.select(F.col("doc_id").alias("id"), F.col("lang").alias("group"), leaf.alias("leaf"), F.when(altered, hashed(n_chars + 1)).otherwise(leaf).alias("checked"))
    return build_manifest(rows).withColumnRenamed("id", "doc_id")
