"""Dense ids 1, 2, ... per group, in a total order, without a single-task window.

A window over a whole group puts the group into one task. When one dataset
holds a third of all rows that task holds a third of the data. Both operators
below number rows in bounded pieces and add per-piece offsets computed from a
small table of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pizarra.sources.tables import cut_lineage


def number_by_integer_key(df: DataFrame, group_by: Sequence[str], key: str,
                          name: str = "id", block_bits: int = 16, block: str | None = None) -> DataFrame:
    """Number rows 1.. within each group in ascending order of a unique integer key.

    ``key`` must be unique within a group and not null. Rows are cut into
    blocks of ``2**block_bits`` consecutive key values, so one block never
    holds more than that many rows however large the group is. Rows are
    numbered inside their block, and each block is offset by the rows of the
    earlier blocks of its group. ``block`` may name a column that already
    holds ``key >> block_bits``, so that a frame already partitioned on
    (group, block) is numbered without another shuffle.
    """
    group_by = list(group_by)
    blocked = (df.withColumn("_pz_block", F.shiftright(F.col(key), block_bits)) if block is None
               else df.withColumnRenamed(block, "_pz_block"))
    counts = blocked.groupBy(*group_by, "_pz_block").agg(F.count(F.lit(1)).alias("_pz_n"))
    before = Window.partitionBy(*group_by).orderBy("_pz_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*group_by, "_pz_block",
                            F.coalesce(F.sum("_pz_n").over(before), F.lit(0)).alias("_pz_offset"))
    inside = Window.partitionBy(*group_by, "_pz_block").orderBy(key)
    numbered = blocked.withColumn("_pz_rn", F.row_number().over(inside))
    return (numbered.join(offsets, [*group_by, "_pz_block"])
            .withColumn(name, (F.col("_pz_offset") + F.col("_pz_rn")).cast("bigint"))
            .drop("_pz_block", "_pz_rn", "_pz_offset"))


def number_rows(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column],
                name: str = "id", num_partitions: int | None = None) -> DataFrame:
    """Number rows 1.. within each group in a total order of any orderable columns.

    The order must be total within a group. Rows are range-partitioned on
    (group, order) and sorted inside each partition, so a group's rows in one
    partition are contiguous. A row's number is its position in the partition
    minus the first position of its group there, plus the rows of its group in
    earlier partitions. The counts table has at most one row per partition and
    group piece.

    Range boundaries come from a sample, so two evaluations of the same plan
    may cut the rows differently. The partitioned, positioned rows are
    therefore checkpointed to the shared folder once, and both the counts and
    the numbering read that one copy; it also survives the loss of an
    executor.
    """
    group_by = list(group_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    keys = [F.col(c) for c in group_by] + order_cols
    ranged_rows = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ranged = cut_lineage(ranged_rows
                         .sortWithinPartitions(*keys)
                         .withColumn("_pz_part", F.spark_partition_id())
                         .withColumn("_pz_pos", F.monotonically_increasing_id()))
    counts = ranged.groupBy("_pz_part", *group_by).agg(
        F.count(F.lit(1)).alias("_pz_n"), F.min("_pz_pos").alias("_pz_first"))
    before = Window.partitionBy(*group_by).orderBy("_pz_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("_pz_part", *group_by, "_pz_first",
                            F.coalesce(F.sum("_pz_n").over(before), F.lit(0)).alias("_pz_offset"))
    return (ranged.join(offsets, ["_pz_part", *group_by])
            .withColumn(name, (F.col("_pz_offset") + F.col("_pz_pos") - F.col("_pz_first") + 1)
                        .cast("bigint"))
            .drop("_pz_part", "_pz_pos", "_pz_first", "_pz_offset"))
