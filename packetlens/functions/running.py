"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.session import cut_lineage


def running_total(rows: DataFrame, group: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over the earlier rows of their group.

    Two passes: rows are sorted across tasks, so a large group is spread over
    many, and summed up within each task's part of a group; the parts' sums are
    then added up.  ``order`` has to tell the rows of a group apart.
    """
    placed = cut_lineage(rows.withColumn(name, value).repartitionByRange(*group, *order).withColumn("__part", F.spark_partition_id()))
    part = W.partitionBy(*group).orderBy("__part").rowsBetween(W.unboundedPreceding, -1)
    sums = placed.groupBy(*group, "__part").agg(F.sum(name).alias("__sum"))
    before = sums.select(*group, "__part", F.coalesce(F.sum("__sum").over(part), F.lit(0)).alias("__before"))
    within = F.sum(name).over(W.partitionBy(*group, "__part").orderBy(*order)) - F.col(name)
    return placed.withColumn(name, within).join(before, [*group, "__part"]).withColumn(name, F.col(name) + F.col("__before")).drop("__part", "__before")
