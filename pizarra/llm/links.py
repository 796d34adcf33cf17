"""Shared parts of similarity joins: groups cut into tiles, and links folded into small trees.

A similarity join compares the rows of a group with each other. A group can
hold any share of all rows, so it is cut into tiles of bounded size and each
pair of tiles is one unit of work. A unit returns no pairs: it folds the links
it finds into trees, at most one edge per row.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_tiles(rows: DataFrame, group: str, key: str, tile_rows: int) -> DataFrame:
    """Deal a group's rows to pairs of tiles, adding ``tile``, ``first`` and ``second``.

    ``key`` spreads rows over tiles. A row appears once for each tile of its
    group, so each two rows of a group meet in one (first, second) pair.
    """
    tiles = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("tiles")).where(F.col("tiles") > tile_rows)
             .select(group, F.ceil(F.col("tiles") / tile_rows).cast("int").alias("tiles")))
    tiled = (rows.join(tiles, group, "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .withColumn("tile", F.pmod(F.xxhash64(F.lit("tile"), F.col(key)), F.col("tiles")).cast("int")))
    return (tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other"))
            .drop("tiles", "other"))


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of the linked positions a[i], b[i]; every position then points at its tree's least one."""
    while True:
        x, y = root[a], root[b]
        differ = x != y
        if not differ.any():
            return root
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
