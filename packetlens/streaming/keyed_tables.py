"""Tables whose rows are replaced by key, kept as versions that each hold only what changed.

Spark's file sinks only append, and Parquet has no in-place update.  A table is
therefore a row of versions, ``<table>/v=<number>.<attempt>``, and a row counts
until a later version names its key again.  A version holds the keys that changed
with their rows, so writing one costs as much as the change, not as the table.
Every ``WHOLE_EVERY`` versions one holds the whole table, so readers never need
more than the last ones.  The keys that a version names are also listed by themselves,
``<table>/named/v=<number>.<attempt>``, so readers find the rows that count without
reading those that later versions replace.

Readers take versions that Spark committed (they have ``_SUCCESS``).  Each attempt
to write a version has a folder of its own: what a stopped job leaves is passed
over, and a job that writes the same version again (Structured Streaming replays
a batch with its number and input) changes nothing.  Nothing is deleted; old
versions are left for the table's owner to expire.
"""

from __future__ import annotations

import re
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v=(\d+)(?:\.\w+)?$")

WHOLE_EVERY = 32
NAMED = "named"

# Hadoop's setting for whether a write ends with ``_SUCCESS``.
MARKS_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def committed_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folder of each committed version of the table at ``path``, in ascending order of their numbers.

    The folder is listed through the file system that Spark's writer uses, so a
    path without a scheme means the cluster's default file system here too.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not filesystem.exists(root):
        return {}
    found = [(_VERSION.match(entry.getPath().getName()), entry.getPath()) for entry in filesystem.listStatus(root)]
    done = [(int(m[1]), folder.toString()) for m, folder in found if m and filesystem.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"))]
    return dict(sorted(done, reverse=True)[::-1])


def _attempt(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/v={number}.{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, path: str, number: int | None = None) -> DataFrame:
    """Write ``df`` as version ``number`` (by default the next one) and read it back."""
    spark = df.sparkSession
    if number is None:
        number = max(committed_versions(spark, path), default=-1) + 1
    target = _attempt(path, number)
    df.write.parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version by itself, for tables of which every version is whole."""
    versions = committed_versions(spark, path)
    return spark.read.parquet(versions[max(versions)]) if versions else None


def _named(path: str) -> str:
    return f"{path.rstrip('/')}/{NAMED}"


def _current(spark: SparkSession, path: str, keys: list[str], before: int | None = None) -> DataFrame | None:
    versions = {n: folder for n, folder in committed_versions(spark, path).items() if before is None or n < before}
    if not versions:
        return None
    whole = max((n for n in versions if n % WHOLE_EVERY == 0), default=0)
    read = {n: spark.read.parquet(folder).withColumn("__version", F.lit(n)) for n, folder in versions.items() if n >= whole}
    # A whole version also holds keys that its batch did not name, so its own rows tell its keys.
    listed = {n: folder for n, folder in committed_versions(spark, _named(path)).items() if n % WHOLE_EVERY}
    keyed = [spark.read.parquet(listed[n]).withColumn("__version", F.lit(n)) if n in listed else version for n, version in read.items()]
    named = reduce(DataFrame.unionByName, [version.select(*keys, "__version") for version in keyed])
    newest = named.groupBy(*keys).agg(F.max("__version").alias("__version"))
    # Versions of which later ones name every key hold no row that counts; at most WHOLE_EVERY are left.
    live = [r[0] for r in newest.select("__version").distinct().collect()] or [max(read)]
    rows = reduce(DataFrame.unionByName, [read[n] for n in sorted(live)])
    return rows.join(newest, [*keys, "__version"]).where("NOT __gone").drop("__version", "__gone")


def read_table(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """The rows that count now, or None when nothing was written yet."""
    return _current(spark, path, keys)


def upsert(spark: SparkSession, path: str, batch_id: int, updates: DataFrame, keys: list[str], replaced: DataFrame | None = None) -> None:
    """Write version ``batch_id``: the rows of ``updates`` replace those with the same ``keys``.

    Keys that appear in ``replaced`` (by default in ``updates``) but have no row in
    ``updates`` lose their rows.  ``keys`` are never null.
    """
    target = _attempt(path, batch_id)
    changed = updates.withColumn("__gone", F.lit(False))
    # ``updates`` may be costly, so it runs once: which keys have no row left is told from
    # the written rows.  The version counts after the second write, which marks it as done.
    changed.write.option(MARKS_SUCCESS, "false").parquet(target)
    written = spark.read.schema(changed.schema).parquet(target)
    named = write_version((written if replaced is None else replaced).select(*keys).distinct(), _named(path), batch_id)
    gone = named.join(written.select(*keys).distinct(), keys, "left_anti").withColumn("__gone", F.lit(True))
    rest = written.limit(0).unionByName(gone, allowMissingColumns=True)
    if batch_id % WHOLE_EVERY == 0:
        before = _current(spark, path, keys, batch_id)
        if before is not None:
            rest = rest.unionByName(before.join(named, keys, "left_anti").withColumn("__gone", F.lit(False)))
    rest.write.mode("append").parquet(target)
