"""Deliveries appended to stored readings, and what a failed one leaves behind."""

from __future__ import annotations

import pytest

from pizarra.plans.uploads import append_lines


def _lines(spark, rows):
    return spark.createDataFrame([(dataset, row, "01/02/2025", str(row), None, "x", None, None, None, "dd/MM/yyyy") for dataset, row in rows],
                                 "dataset_id long, row_no long, fecha string, temperatura string, financiacion string, resultado string, "
                                 "valor string, latitud string, longitud string, date_format string")


def test_lines_are_added_once_and_numbered_on(spark, tmp_path):
    store = f"file://{tmp_path}/store"
    append_lines(_lines(spark, [(1, 4), (1, 2), (1, 2)]), store)
    for _ in range(2):  # the second time nothing is new
        stored = append_lines(_lines(spark, [(1, 3), (1, 4), (1, 9), (2, 7)]), store)
        found = sorted((row.dataset_id, row.record_id, row.row_no, row.delivery) for row in stored.collect())
        assert found == [(1, 1, 2, 1), (1, 2, 4, 1), (1, 3, 3, 2), (1, 4, 9, 2), (2, 1, 7, 2)]
