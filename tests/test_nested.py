"""Nested uploads of any shape: stored as relational tables and rebuilt; all documents are made up for the test."""

from __future__ import annotations

import json

from pizarra.plans import nested
from pizarra.plans.nested import import_documents, rebuild_rows


def _stored(spark, tmp_path, docs):
    (tmp_path / "docs.json").write_text("\n".join(doc if isinstance(doc, str) else json.dumps(doc) for doc in docs))
    import_documents(spark, str(tmp_path / "docs.json"), str(tmp_path / "tables"))
    return str(tmp_path / "tables")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_objects_arrays_and_plain_elements_come_back(spark, tmp_path):
    docs = [{"id": 1, "where": {"city": " Salta ", "at": {"lat": "-24.8"}}, "tags": ["x", "x", "y"], "grid": [[1, 2], [3]]},
            {"id": 2, "where": None, "tags": []}, {"id": 2, "where": None, "tags": []}]
    store = _stored(spark, tmp_path, docs)
    got = rebuild_rows(spark, store, {"id": ("id", "int"), "city": ("where.city", "string"), "lat": ("where.at.lat", "double"),
                                      "tag": ("tags.value", "string"), "absent": ("none.such", "string")})
    first = [(1, " Salta ", -24.8, tag, None) for tag in "xxy"]
    assert _rows(got) == sorted([*first, *[(2, None, None, None, None)] * 2], key=str)
    assert _rows(rebuild_rows(spark, store, {"cell": ("grid.value.value", "int")})) == sorted([(1,), (2,), (3,), (None,), (None,)], key=str)


def test_equal_objects_are_stored_once_and_every_path_has_a_type(spark, tmp_path):
    part = {"code": "07", "day": "2024-02-29", "size": "1,5"}
    store = _stored(spark, tmp_path, [{"parts": [part, part]}, {"parts": [part], "note": "a:b"}])
    entities = spark.read.parquet(f"{store}/entities").where("level = 'parts'")
    assert entities.select("entity_id").distinct().count() == 1
    assert spark.read.parquet(f"{store}/links").count() == 3
    assert {row.path: row.type for row in spark.read.parquet(f"{store}/paths").collect()} == {
        "parts": "object", "parts.code": "int", "parts.day": "date", "parts.size": "numeric", "note": "string"}
    assert [row.code for row in rebuild_rows(spark, store, {"code": ("parts.code", "string")}).collect()] == ["07"] * 3


def test_broken_lines_are_kept_and_an_empty_upload_has_no_rows(spark, tmp_path):
    store = _stored(spark, tmp_path, [{"a": 1}, '{"a": '])
    assert _rows(rebuild_rows(spark, store, {"a": ("a", "int"), "broken": ("_corrupt_record", "string")})) == [(1, None), (None, '{"a": ')]
    (tmp_path / "none").mkdir()
    assert rebuild_rows(spark, _stored(spark, tmp_path / "none", []), {"a": ("a", "int")}).count() == 0


def test_objects_that_share_a_text_are_not_sorted_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nested, "ROWS_PER_TASK", 100)
    store = _stored(spark, tmp_path, [{"id": k, "kind": "same"} for k in range(300)])
    rows = rebuild_rows(spark, store, {"id": ("id", "int"), "kind": ("kind", "string")})
    assert "ShuffledHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
    assert _rows(rows) == sorted(((k, "same") for k in range(300)), key=str)
