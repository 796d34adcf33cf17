"""Rules that the sample tables have no case for, on hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from pizarra.operators.graph import star_forest
from pizarra.plans.charts import pivot_table_wide, table_chart_pivot


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(400)], "src long, dst long").orderBy(F.xxhash64("src"))
    assert {(r.src, r.dst) for r in star_forest(edges).collect()} == {(k, 0) for k in range(1, 401)}


def test_wide_table_has_the_cells_of_the_long_one(spark, tiny):
    wide = {(r.dataset_id, r.financiacion, c.resultado, c.n) for r in pivot_table_wide(spark, tiny).collect() for c in r.counts}
    assert wide == {tuple(r) for r in table_chart_pivot(spark, tiny).collect()}
