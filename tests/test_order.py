"""Display order of the ordered reports: charts by key, listings by name, pages and ranks."""

from __future__ import annotations

from pyspark.sql import functions as F

from pizarra.plans import charts
from pizarra.plans.sharing import paginate


def test_bar_chart_is_in_dataset_then_value_order(spark, tiny):
    rows = [(r.dataset_id, r.resultado) for r in charts.bar_chart_counts(spark, tiny).collect()]
    assert rows == sorted(rows, key=lambda r: (r[0], r[1].encode()))


def test_line_chart_is_in_date_order_with_running_totals(spark, tiny):
    rows = charts.line_chart_series(spark, tiny).collect()
    assert [(r.dataset_id, r.fecha) for r in rows] == sorted((r.dataset_id, r.fecha) for r in rows)
    running = {}
    for r in rows:
        running[r.dataset_id] = running.get(r.dataset_id, 0) + r.n
        assert r.n_cumulative == running[r.dataset_id]


def test_pages_are_numbered_in_order(spark):
    # Made-up dataset names.
    df = spark.createDataFrame([(i, f"temperaturas {i % 7}") for i in range(1, 26)], "dataset_id long, name string")
    page = paginate(df, [F.col("name"), F.col("dataset_id")], 2).collect()
    ordered = sorted(((f"temperaturas {i % 7}", i) for i in range(1, 26)))
    assert [(r.position, r.name, r.dataset_id) for r in page] == \
        [(11 + j, n, d) for j, (n, d) in enumerate(ordered[10:20])]
    assert {r.n_pages for r in page} == {3}
    assert paginate(df.limit(0), [F.col("name")], 1).count() == 0
