"""Mixing sources of documents to target weights, in shards that are samples of the whole mix.

Each source gets a target in words. Its documents are dealt at random to
blocks, and whole passes over the source plus some further blocks reach the
target; single documents of the next blocks fill the rest, where a document
longer than what is left is passed over. A splitting tree then halves
the shards again and again and draws, by the multivariate hypergeometric
distribution, how many blocks of each source go to either half. So every shard
knows its exact quota. Blocks in permuted order fill the quotas, each in one
place, and a shard's documents are shuffled among themselves.

Only per-source totals and quotas pass through the driver, so sources are meant
to be a configured list of corpora, not a free-text column.

Defined results: null or empty texts have no words, and follow their block; a
null source is a source of its own; rows with equal ids are drawn together; a
document is never drawn more often than ``most_passes``.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pizarra.sources.tables import cut_lineage


def targets(sizes: Mapping, weights: Mapping, share: float, most_passes: float) -> dict:
    """Words per source: ``share`` of all words by weight, no source above ``most_passes`` times its size."""
    left, open_, found = share * sum(sizes.values()), dict(sizes), {}
    while open_:
        unit = left / sum(weights[source] for source in open_)
        full = [source for source, size in open_.items() if unit * weights[source] > most_passes * size]
        if not full:
            return found | {source: unit * weights[source] for source in open_}
        for source in full:
            found[source] = float(most_passes * open_.pop(source))
            left -= found[source]
    return found


def shard_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows), by a tree of hypergeometric splits."""
    quotas = np.zeros((shards, len(blocks)), np.int64)
    draw, nodes = np.random.default_rng(seed), [(0, shards, blocks)]
    while nodes:
        first, last, held = nodes.pop()
        if last - first == 1:
            quotas[first] = held
            continue
        middle = (first + last) // 2
        part = int(held.sum()) * (middle - first) // (last - first)
        left = draw.multivariate_hypergeometric(held, part, method="marginals")
        nodes += [(first, middle, left), (middle, last, held - left)]
    return quotas


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Documents by block and in random order within it, each taken if it still fits in the gap."""
    gap, taken = float(rows["gap"].iloc[0]), []
    rows = rows.sort_values(["block", "place", "id"])
    for size in rows["size"]:
        taken.append(size <= gap)
        gap -= size if taken[-1] else 0
    return rows.loc[taken, ["number", "block", "id", "size"]].rename(columns={"id": "drawn_id"})


class Mix:
    """A plan that says for each document in which shards it is drawn.

    ``weights`` gives each source's weight from the sorted list of sources,
    null last.
    """

    def __init__(self, docs: DataFrame, id_column: str, source: str, text: str, weights, share: float = 1.5,
                 most_passes: int = 2, seed: int = 7, block_words: int = 250_000, shard_words: int = 5_000_000):
        self.id, self.source, self.seed = id_column, source, seed
        spark = docs.sparkSession
        words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
        self.sizes = cut_lineage(docs.select(F.col(id_column), F.col(source), words.cast("bigint").alias("size")))
        sizes = {row[0]: row[1] for row in self.sizes.groupBy(source).agg(F.sum("size")).collect()}
        names = sorted(sizes, key=lambda name: (name is None, (name or "").encode()))
        goals = targets(sizes, dict(zip(names, weights(names))), share, most_passes)
        rows = [(name, k, sizes[name], float(goals[name]), math.ceil(sizes[name] / block_words) or 1,
                 int(goals[name] // sizes[name]) if sizes[name] else 0) for k, name in enumerate(names)]
        self.sources = spark.createDataFrame(
            rows, "mix_source string, number int, source_size bigint, target double, blocks int, passes int")

        before = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = (self._placed(self.sizes).groupBy("number", "block", "blocks", "passes", "source_size", "target")
                  .agg(F.sum("size").alias("size"))
                  .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
                  .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
                  .withColumn("gap", F.when((F.col("before") < F.col("rest"))
                                            & (F.col("before") + F.col("size") > F.col("rest")), F.col("rest") - F.col("before")))
                  .withColumn("again", F.col("before") < F.col("rest")))
        blocks = cut_lineage(blocks.select("number", "block", "blocks", "passes", "again", "gap"))
        self.edge = self._fill_gaps(blocks)
        filled = self.edge.select("number", "block", F.lit(True).alias("filled")).distinct()
        blocks = (blocks.join(filled, ["number", "block"], "left")
                  .withColumn("partial", F.col("gap").isNotNull() | F.col("filled").isNotNull())
                  .withColumn("again", (F.col("again") | F.col("partial")).cast("int"))
                  .withColumn("draws", F.col("passes") + F.col("again"))
                  # The last pass holds only some blocks, which are numbered anew.
                  .withColumn("turn", F.coalesce(F.sum("again").over(before), F.lit(0)).cast("int")))
        blocks = cut_lineage(blocks.select("number", "block", "blocks", "passes", "draws", "turn", "partial"))
        drawn = {row[0]: row[1] for row in blocks.groupBy("number").agg(F.sum("draws")).collect()}
        totals = np.array([drawn.get(k, 0) for k in range(len(names))], np.int64)
        shards = max(1, math.ceil(sum(goals.values()) / shard_words))
        ends = np.cumsum(shard_quotas(totals, shards, seed), axis=0)
        steps = [next(a for a in range(max(1, int(0.618 * total)), total + 2) if math.gcd(a, total) == 1) if total else 1
                 for total in totals.tolist()]

        @F.arrow_udf("array<int>")
        def places(number: pa.Array, block: pa.Array, blocks: pa.Array, passes: pa.Array, draws: pa.Array,
                   turn: pa.Array) -> pa.Array:
            columns = (x.to_pylist() for x in (number, block, blocks, passes, draws, turn))
            return pa.array([[int(np.searchsorted(ends[:, k], ((b if p < whole else t) + p * n) * steps[k] % int(totals[k]),
                                                  side="right"))
                              for p in range(d)] for k, b, n, whole, d, t in zip(*columns)], pa.list_(pa.int32()))

        self.blocks = cut_lineage(blocks.select(
            "number", "block", "partial", places("number", "block", "blocks", "passes", "draws", "turn").alias("block_shards")))

    def _fill_gaps(self, blocks: DataFrame) -> DataFrame:
        """The single documents that fill what whole blocks leave of each source's target.

        Each round looks at as many further blocks as hold enough documents that
        fit, until every gap is closed or no document fits. All rounds together
        take no more words than the first block left open.
        """
        spark, kind = blocks.sparkSession, "number int, block int, drawn_id bigint, size bigint"
        found = spark.createDataFrame([], kind)
        before = Window.partitionBy("number").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        gaps = {row.number: (row.block, row.gap) for row in blocks.where(F.col("gap").isNotNull()).collect()}  # one per source
        while gaps:
            open_ = spark.createDataFrame([(k, *gap) for k, gap in gaps.items()], "number int, first int, gap double")
            fit = (self._placed(self.sizes).where((F.col("size") > 0) & F.col(self.id).isNotNull())
                   .join(F.broadcast(open_), "number").where(F.col("block") >= F.col("first"))
                   .groupBy("number", "block", F.col(self.id).alias("id"), "gap").agg(F.sum("size").alias("size"))
                   .where(F.col("size") <= F.col("gap")))
            near = cut_lineage(fit.groupBy("number", "block", "gap").agg(F.sum("size").alias("held"))
                               .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0)))
                               .where(F.col("before") < F.col("gap")).select("number", "block"))
            drawn = cut_lineage(fit.join(near, ["number", "block"]).withColumn("place", F.xxhash64(F.lit(self.seed + 1), "id"))
                                .groupBy("number").applyInPandas(_fill, kind))
            found = found.union(drawn)
            taken = {row[0]: row[1] for row in drawn.groupBy("number").agg(F.sum("size")).collect()}
            last = {row[0]: row[1] for row in near.groupBy("number").agg(F.max("block")).collect()}
            gaps = {k: (block + 1, gaps[k][1] - taken[k]) for k, block in last.items() if gaps[k][1] - taken[k] >= 1}
        return found

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Rows with their source's plan and their random block."""
        return (rows.join(F.broadcast(self.sources), F.col(self.source).eqNullSafe(F.col("mix_source")))
                .withColumn("block", F.pmod(F.xxhash64(F.lit(self.seed), F.col(self.id)), F.col("blocks")).cast("int")))

    def place(self, rows: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and ``shards``, the shard of each time a row is drawn."""
        last = F.col("partial") & F.col("drawn_id").isNull()
        shards = F.when(last, F.slice("block_shards", 1, F.size("block_shards") - 1)).otherwise(F.col("block_shards"))
        clear = rows.drop("number", "block", "blocks", "passes", "partial", "block_shards", "drawn_id", "mix_source",
                          "source_size", "target", "shards")
        # The single documents are at most one block of words for each source.
        return (self._placed(clear).join(self.blocks, ["number", "block"])
                .join(F.broadcast(self.edge.select("drawn_id").distinct()), F.col(self.id) == F.col("drawn_id"), "left")
                .withColumn("shards", shards)
                .select(*clear.columns, "source_size", "target", "shards"))

    def draw(self, docs: DataFrame) -> DataFrame:
        """The mixed documents, repeated as often as drawn, by shard and in random order within it."""
        rows = docs.select(F.col(self.id), F.col(self.source), F.struct("*").alias("_row"))  # names cannot clash in there
        return (self.place(rows).withColumn("_shard", F.explode("shards")).repartition("_shard")
                .sortWithinPartitions("_shard", F.xxhash64(F.lit(self.seed + 2), "_shard", F.col(self.id)))
                .select("_row.*"))
