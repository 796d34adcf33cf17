"""Properties of whole jobs on the smallest tables: bounds, round trips and brute force."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import duckdb_rows
from pizarra.plans import charts, classes


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_quantiles_within_rank_bounds(spark, tiny):
    got = {r.dataset_id: r for r in charts.approx_temperature_quantiles(spark, tiny).collect()}
    _, exact = duckdb_rows(tiny, f"WITH typed AS ({charts.TYPED_READINGS_SQL}) "
                                 "SELECT dataset_id, list(temperatura ORDER BY temperatura) FROM typed "
                                 "WHERE temperatura IS NOT NULL GROUP BY 1")
    assert len(got) == len(exact)
    for dataset_id, values in exact:
        n = len(values)
        row = got[dataset_id]
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, "estimate must be a present value"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_submitters_within_bound(spark, tiny):
    got = dict(_rows(classes.approx_distinct_submitters(spark, tiny)))
    _, exact = duckdb_rows(tiny, "SELECT a.dataset_id, count(DISTINCT s.user_id) FROM submissions s "
                                 "JOIN activities a ON a.activity_id = s.activity_id "
                                 "WHERE a.dataset_id IS NOT NULL GROUP BY 1")
    assert set(got) == {d for d, _ in exact}
    for d, true in exact:
        assert abs(got[d] - true) <= 0.05 * true + 2


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_student_components_match_union_find(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = dict(_rows(classes.student_course_components(spark, base)))
    _, enrol = duckdb_rows(base, "SELECT DISTINCT user_id, course_id FROM enrolments WHERE user_id IS NOT NULL")
    by_course = {}
    for u, c in enrol:
        by_course.setdefault(c, []).append(u)
    edges = [(members[0], m) for members in by_course.values() for m in members[1:]]
    expected = _union_find({u for u, _ in enrol}, edges)
    assert got == expected


def test_pivot_cells_add_up_to_pair_counts(spark, tiny):
    pivot = Counter(_rows(charts.table_chart_pivot(spark, tiny).where(F.col("n") > 0)))
    dots = Counter(_rows(charts.dot_chart_bubbles(spark, tiny).select("dataset_id", "financiacion",
                                                                      "resultado", "n")))
    assert pivot == dots


def test_pie_keeps_total_and_tail_matches_drill_down(spark, tiny):
    slices = charts.pie_chart_shares(spark, tiny)
    totals = dict(_rows(slices.groupBy("dataset_id").agg(F.sum("n"))))
    series = charts.line_chart_series(spark, tiny).groupBy("dataset_id").agg(F.max("n_cumulative"))
    assert totals == dict(_rows(series))
    tail = dict(_rows(slices.where("is_other").select("dataset_id", "n")))
    drilled = dict(_rows(charts.pie_tail_drill_down(spark, tiny).groupBy("dataset_id").count()))
    assert {d: min(n, 1000) for d, n in tail.items()} == drilled


def test_bar_drill_down_matches_its_bar(spark, tiny):
    bars = dict(_rows(charts.bar_chart_counts(spark, tiny).where(F.col("resultado") == "positivo")
                      .select("dataset_id", "n")))
    drilled = dict(_rows(charts.inspect_chart_records(spark, tiny).groupBy("dataset_id").count()))
    assert {d: min(n, 1000) for d, n in bars.items()} == drilled
