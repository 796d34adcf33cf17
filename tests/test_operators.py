"""Golden tests of the operators on small rows built here, odd rows included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pizarra.operators.ids import number_by_integer_key, number_rows


def _readings(spark):
    # Made-up readings: two datasets, nulls in the filter attributes.
    rows = [(1, "publico", "positivo", 37.0), (1, "publico", "negativo", 38.0), (1, "privado", "negativo", 39.0),
            (1, "privado", "positivo", 40.0), (1, None, "positivo", 38.0), (1, "publico", None, 38.0),
            (2, "privado", "negativo", 36.0), (2, "publico", "dudoso", None)]
    return spark.createDataFrame(rows, "dataset_id long, financiacion string, resultado string, temperatura double")


def _counts(spark, n_dates, extra=()):
    rows = [(1, f"2024-01-{d:02d}", d) for d in range(1, n_dates + 1)] + list(extra)
    return spark.createDataFrame(rows, "dataset_id long, fecha string, n long")


def test_number_by_integer_key_is_dense_in_key_order(spark):
    keys = [k * 7919 % 300000 for k in range(1, 3000)]
    rows = [(1 if k % 3 else 2, k) for k in keys]
    df = spark.createDataFrame(rows, "g long, k long").repartition(5)
    got = number_by_integer_key(df, ["g"], "k", "id", block_bits=10).collect()
    for g in (1, 2):
        mine = sorted((r.k, r.id) for r in got if r.g == g)
        assert [i for _, i in mine] == list(range(1, len(mine) + 1))


def test_number_rows_orders_nulls_first_and_ignores_partitioning(spark):
    rows = [(1, None), (1, "b"), (1, "a"), (2, "z"), (2, None), (1, "c")]
    df = spark.createDataFrame(rows, "g long, v string")
    for parts in (1, 3):
        got = {(r.g, r.v): r.id for r in number_rows(df, ["g"], [F.col("v").asc_nulls_first()],
                                                     num_partitions=parts).collect()}
        assert got == {(1, None): 1, (1, "a"): 2, (1, "b"): 3, (1, "c"): 4, (2, None): 1, (2, "z"): 2}


def _posts(spark, texts):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(texts)], "post_id long, full_text string")


def test_number_rows_numbers_a_hot_group_cut_into_many_range_partitions(spark):
    # Group 1 holds almost every row, so the range partitioning cuts it into many pieces.
    rows = [(1, f"v{i:05d}") for i in range(6000)] + [(2, f"w{i:03d}") for i in range(30)]
    df = spark.createDataFrame(rows, "g long, v string").repartition(4)
    numbered = number_rows(df, ["g"], ["v"], num_partitions=8)
    got = sorted((r.g, r.v, r.id) for r in numbered.collect())
    for g in (1, 2):
        mine = [(v, i) for gg, v, i in got if gg == g]
        assert [i for _, i in mine] == list(range(1, len(mine) + 1))
        assert [v for v, _ in mine] == sorted(v for v, _ in mine)
