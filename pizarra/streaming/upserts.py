"""Stored state tables updated by streaming micro-batches.

A streaming query hands each micro-batch to ``foreachBatch``. The batch is
aggregated per key and written as the delta of that batch id; every few
batches the deltas are folded into a snapshot with one row per key. Reading
the state folds the newest snapshot with the deltas after it. Values combine
with associative aggregates (sum, min, max), so the order of batches does not
matter.

Every write is named by a batch id and overwritten on replay, so a batch that
runs again after a stop (between its write and the checkpoint commit) gives
the same files: a resumed stream neither loses nor double counts. A batch
costs a write of its own size; only the periodic snapshot rewrites the state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fold the deltas into a snapshot once this many batches have accumulated.
SNAPSHOT_EVERY = 20

AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def _list_ids(spark: SparkSession, root: str, prefix: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(prefix)):
            continue
        files = [f.getPath().getName() for f in fs.listStatus(status.getPath())]
        # A complete write has its success marker; an empty batch wrote no data file.
        if "_SUCCESS" in files and any(f.endswith(".parquet") for f in files):
            ids.append(int(name[len(prefix):]))
    return sorted(ids)


def _fold(frames: list[DataFrame], keys: Sequence[str], combine: dict[str, str]) -> DataFrame:
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.groupBy(*keys).agg(*[AGGREGATES[how](c).alias(c) for c, how in combine.items()])


def read_state(spark: SparkSession, root: str, keys: Sequence[str], combine: dict[str, str],
               upto: int | None = None, below_snapshot: int | None = None) -> DataFrame | None:
    """The state after all batches (or up to batch ``upto``): newest snapshot plus later deltas.

    ``below_snapshot`` ignores snapshots from that batch on, so a snapshot can
    be rebuilt from its own inputs.
    """
    snapshots = [s for s in _list_ids(spark, f"{root}/snapshots", "upto=")
                 if (upto is None or s <= upto) and (below_snapshot is None or s < below_snapshot)]
    base = snapshots[-1] if snapshots else -1
    deltas = [d for d in _list_ids(spark, f"{root}/deltas", "batch=")
              if d > base and (upto is None or d <= upto)]
    frames = ([spark.read.parquet(f"{root}/snapshots/upto={base}")] if snapshots else []) + \
        [spark.read.parquet(f"{root}/deltas/batch={d}") for d in deltas]
    if not frames:
        return None
    if len(frames) == 1 and snapshots:
        return frames[0]
    return _fold(frames, keys, combine)


def upsert_batch(batch: DataFrame, batch_id: int, root: str, keys: Sequence[str],
                 combine: dict[str, str]) -> None:
    """Write this batch's per-key aggregates; every ``SNAPSHOT_EVERY`` batches fold a snapshot."""
    spark = batch.sparkSession
    batch.write.mode("overwrite").parquet(f"{root}/deltas/batch={batch_id}")
    if (batch_id + 1) % SNAPSHOT_EVERY == 0:
        snapshot(spark, root, keys, combine, batch_id)


def snapshot(spark: SparkSession, root: str, keys: Sequence[str], combine: dict[str, str],
             upto: int) -> None:
    """Fold the state up to batch ``upto`` into one row per key."""
    state = read_state(spark, root, keys, combine, upto, below_snapshot=upto)
    if state is not None:
        state.write.mode("overwrite").parquet(f"{root}/snapshots/upto={upto}")


def compact(spark: SparkSession, root: str, keys: Sequence[str], combine: dict[str, str]) -> None:
    """Fold every delta written so far into a snapshot, leaving one row per key."""
    deltas = _list_ids(spark, f"{root}/deltas", "batch=")
    snapshots = _list_ids(spark, f"{root}/snapshots", "upto=")
    if deltas and (not snapshots or deltas[-1] > snapshots[-1]):
        snapshot(spark, root, keys, combine, deltas[-1])
