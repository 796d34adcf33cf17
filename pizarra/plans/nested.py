"""Nested JSON uploads of any shape as relational tables, and flat rows rebuilt from them.

Nothing about an upload's fields is known beforehand: paths come from the
documents, types from the values. Every object, at whatever depth, is an
entity told by a digest of its content, so equal objects meet in one entity
without being compared. Five tables hold an upload of any shape:

``facts``     one row per document: ``entity_id``
``links``     the objects inside each object: ``level``, ``parent_id``, ``position``, ``entity_id``
``entities``  the values of each distinct object: ``level``, ``entity_id``, ``path``, ``value_id``
``values``    the distinct texts at each path: ``path``, ``value_id``, ``text``
``paths``     every path, the level it belongs to, and its type: ``path``, ``level``, ``type``

A level is the path of its objects; documents themselves have the level ''.
Texts are stored as they came, whatever type they fit.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pizarra.plans.uploads import fitting_type, type_fits

# Stored rows that one task joins or brings together, about.
ROWS_PER_TASK = 250_000


def _tasks(stored: DataFrame) -> int:
    """How many tasks share a stored table; its files tell the number of rows."""
    return max(1, -(-stored.count() // ROWS_PER_TASK))


def _digest(text: Column) -> Column:
    """128 bits of SHA-256, which tell any number of stored values apart."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _join_path(level: str, name: str) -> str:
    name = f"`{name}`" if "." in name else name
    return f"{level}.{name}" if level else name


def _is_leaf(kind: T.DataType) -> bool:
    return not isinstance(kind, (T.StructType, T.ArrayType))


def _objects_in(value: Column, kind: T.DataType) -> tuple[Column, T.StructType]:
    """The objects that a nested field holds, as an array, with their type.

    An array's elements that are no objects become objects with one field, ``value``.
    """
    if isinstance(kind, T.StructType):
        return F.array_compact(F.array(value)), kind
    elements = F.array_compact(value)
    if isinstance(kind.elementType, T.StructType):
        return elements, kind.elementType
    return (F.transform(elements, lambda element: F.struct(element.alias("value"))),
            T.StructType([T.StructField("value", kind.elementType)]))


def _levels(rows: DataFrame, kind: T.StructType, level: str = "") -> Iterator[tuple[str, T.StructType, DataFrame]]:
    """Each level with its objects' type and all of them: ``parent_id``, ``position``, ``entity_id``, ``value``."""
    yield level, kind, rows
    for field in kind:
        if not _is_leaf(field.dataType):
            objects, inner = _objects_in(F.col("value")[field.name], field.dataType)
            found = rows.select(F.col("entity_id").alias("parent_id"), F.posexplode(objects).alias("position", "value"))
            yield from _levels(found.withColumn("entity_id", _digest(F.to_json("value"))), inner, _join_path(level, field.name))


def _union(frames: list[DataFrame], spark: SparkSession, schema: str) -> DataFrame:
    rows = spark.createDataFrame([], schema)
    for frame in frames:
        rows = rows.unionByName(frame)
    return rows


def import_documents(spark: SparkSession, path: str, store: str, date_format: str = "yyyy-MM-dd") -> None:
    """Write the five tables of the JSON documents at ``path``, one object a line, to the new folder ``store``.

    All documents are read to learn their fields. A missing field and one that
    is null are the same, and null elements of arrays are left out. A line that
    is no JSON object is kept whole, as the value at ``_corrupt_record``.
    """
    docs = spark.read.option("primitivesAsString", True).json(path)
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns)) if docs.columns else F.struct(F.lit(None).alias("value"))
    root = docs.select(F.lit(None).cast("binary").alias("parent_id"), F.lit(0).alias("position"), whole.alias("value")) \
        .withColumn("entity_id", _digest(F.to_json("value")))
    root.select("entity_id").write.parquet(f"{store}/facts")

    links, entities, texts, paths = [], [], [], []
    for level, kind, rows in _levels(root, docs.schema):
        if level:
            links.append(rows.select(F.lit(level).alias("level"), "parent_id", "position", "entity_id"))
        leaves = {_join_path(level, field.name): F.col("value")[field.name] for field in kind if _is_leaf(field.dataType)}
        paths += [(path := _join_path(level, field.name), level, None if path in leaves else "object") for field in kind]
        if leaves:
            # Equal objects are found as one row each; only those that stay are spread over a row per field.
            found = rows.select("entity_id", F.array(*map(_digest, leaves.values())).alias("ids")).distinct()
            fields = F.array(*(F.struct(F.lit(path).alias("path"), F.col("ids")[k].alias("value_id")) for k, path in enumerate(leaves)))
            entities.append(found.select(F.lit(level).alias("level"), "entity_id", F.inline(fields)).where("value_id IS NOT NULL"))
            fields = F.array(*(F.struct(F.lit(path).alias("path"), text.alias("text")) for path, text in leaves.items()))
            texts.append(rows.select(F.inline(fields)).where("text IS NOT NULL"))
    _union(links, spark, "level string, parent_id binary, position int, entity_id binary").distinct() \
        .write.parquet(f"{store}/links")
    _union(entities, spark, "level string, entity_id binary, path string, value_id binary").write.parquet(f"{store}/entities")
    _union(texts, spark, "path string, text string").distinct() \
        .select("path", _digest(F.col("text")).alias("value_id"), "text").write.parquet(f"{store}/values")

    fits = (spark.read.parquet(f"{store}/values").withColumn("text", F.expr("nullif(trim(text), '')"))
            .groupBy("path").agg(*type_fits(F.col("text"), F.lit(date_format))).select("path", fitting_type().alias("fits")))
    types = {row.path: row.fits for row in fits.collect()}  # as many rows as the shape has fields
    listed = [(path, level, kind or types.get(path, "string")) for path, level, kind in paths]
    spark.createDataFrame(listed, "path string, level string, type string").coalesce(1).write.parquet(f"{store}/paths")


def rebuild_rows(spark: SparkSession, store: str, columns: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Flat rows from the stored tables: each result column is a path and the type its texts are cast to.

    There is one row per innermost object on the named paths. Where an object has
    none at a level below, the columns of that level are null; a path that no
    document has gives nulls as well. Arrays side by side give each combination.
    """
    levels = {row.path: row.level for row in spark.read.parquet(f"{store}/paths").collect()}
    wanted: list[str] = [""]

    def reach(level: str) -> None:
        if level not in wanted:
            reach(levels[level])
            wanted.append(level)

    for path, _ in columns.values():
        reach(levels.get(path, ""))
    links, held, values = (spark.read.parquet(f"{store}/{name}") for name in ("links", "entities", "values"))
    # One text may stand in a large part of all objects. So the texts, which are all different, are what a task
    # holds in memory, and the objects pass by them; these are then dealt out by their own ids.
    values = values.repartition(_tasks(values), "path", "value_id").hint("shuffle_hash")
    shares = _tasks(held)
    rows = spark.read.parquet(f"{store}/facts").withColumnRenamed("entity_id", "_id0")
    for k, level in enumerate(wanted):
        if level:
            rows = rows.join(links.where(F.col("level") == level).select(
                F.col("parent_id").alias(f"_id{wanted.index(levels[level])}"), F.col("entity_id").alias(f"_id{k}")),
                f"_id{wanted.index(levels[level])}", "left")
        own = {name: path for name, (path, _) in columns.items() if levels.get(path) == level}
        if own:
            texts = (held.where((F.col("level") == level) & F.col("path").isin(*own.values()))
                     .join(values, ["path", "value_id"]).repartition(shares, "entity_id"))
            rows = rows.join(texts.groupBy(F.col("entity_id").alias(f"_id{k}")).agg(
                *(F.max(F.when(F.col("path") == path, F.col("text"))).alias(name) for name, path in own.items())), f"_id{k}", "left")
    return rows.select(*((F.col(f"`{name}`") if path in levels else F.lit(None)).cast(kind).alias(name)
                         for name, (path, kind) in columns.items()))
