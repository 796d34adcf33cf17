"""De-duplication of uploaded lines; the lines are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from pizarra.plans import uploads


def test_tasks_share_the_lines_however_small_these_are(spark, monkeypatch):
    monkeypatch.setattr(uploads, "LINES_PER_TASK", 100)
    lines = spark.range(1000).select(F.lit(1).cast("bigint").alias("dataset_id"), F.col("id").alias("row_no"), F.lit("x").alias("resultado"))
    found = uploads.distinct_lines(lines.unionByName(lines)).groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in found) == 1000
    assert max(row["count"] for row in found) < 150


def test_a_load_finds_its_distinct_lines_once(spark, monkeypatch, tmp_path):
    base, found = f"file://{tmp_path}", []
    spark.createDataFrame([(1, "csv", "dd/MM/yyyy"), (2, "json", "dd/MM/yyyy")], "dataset_id long, file_kind string, date_format string") \
        .write.parquet(f"{base}/uploads.parquet")
    rows = [(1, 5, "01/02/2025", "37"), (1, 3, "02/02/2025", "38"), (1, 3, "02/02/2025", "38"), (2, 1, None, None)]
    lines = spark.createDataFrame(rows, "dataset_id long, row_no long, fecha string, temperatura string")
    lines.select("*", *(F.lit(None).cast("string").alias(name) for name in uploads.READING_COLUMNS[2:])) \
        .write.parquet(f"{base}/health_readings.parquet")
    distinct = uploads.distinct_lines
    monkeypatch.setattr(uploads, "distinct_lines", lambda *args, **kwargs: found.append(1) or distinct(*args, **kwargs))
    stored = uploads.load_csv_upload(spark, base, f"{base}/store")
    assert sorted((row.record_id, row.row_no, row.temperatura) for row in stored.collect()) == [(1, 3, 38.0), (2, 5, 37.0)]
    assert len(found) == 1
