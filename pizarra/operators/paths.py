"""Reading leaves of nested records by dotted path, and folding flat rows back.

A path such as ``vehiculo.marca.nombre`` names a leaf through structs and
arrays. ``flatten_paths`` gives one row per combination of array elements
the paths pass through: every distinct array prefix is exploded exactly
once, so paths that share a prefix bind to the same element (a brand name
and a year in one row come from the same vehicle), while sibling arrays
multiply. ``nest_rows`` is the inverse for one array level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def leaf_name(path: str) -> str:
    """Column name of a flattened leaf: the path with '.' replaced by '_'."""
    return path.replace(".", "_")


def _field(dtype: DataType, name: str) -> DataType:
    if not isinstance(dtype, StructType) or name not in dtype.fieldNames():
        raise ValueError(f"no field {name!r}")
    return dtype[name].dataType


def array_prefixes(schema: StructType, path: str) -> list[str]:
    """The prefixes of ``path`` that end at an array, outermost first."""
    parts = path.split(".")
    found, dtype = [], schema
    for i, part in enumerate(parts):
        dtype = _field(dtype, part)
        while isinstance(dtype, ArrayType):
            found.append(".".join(parts[: i + 1]))
            dtype = dtype.elementType
            if isinstance(dtype, ArrayType):
                raise ValueError(f"nested arrays are not supported at {path!r}")
    return found


def flatten_paths(df: DataFrame, paths: Sequence[str], keep: Sequence[str] = (), outer: bool = False,
                  positions: bool = False) -> DataFrame:
    """One row per combination of array elements the paths pass through.

    Returns ``keep`` columns and one column per path (named by ``leaf_name``).
    With ``outer`` a record whose array is null or empty keeps one row with
    nulls, as inspection needs; charts use the inner form. With ``positions``
    each exploded array adds ``<prefix>_pos`` (from 0).
    """
    schema = df.schema
    prefixes: list[str] = []
    for p in paths:
        for a in array_prefixes(schema, p):
            if a not in prefixes:
                prefixes.append(a)
    prefixes.sort(key=lambda a: a.count("."))
    element = {}
    current = df.select(*keep, *[F.col(p.split(".")[0]) for p in dict.fromkeys(paths)
                                 if p.split(".")[0] not in keep])
    for a in prefixes:
        base = _rebase(a, element)
        alias = "_pz_" + leaf_name(a)
        explode = F.posexplode_outer if outer else F.posexplode
        current = current.select("*", explode(base).alias(f"{alias}_pos", alias))
        element[a] = alias
    out = [F.col(k) for k in keep]
    for p in dict.fromkeys(paths):
        out.append(_rebase(p, element).alias(leaf_name(p)))
    if positions:
        out += [F.col(f"{element[a]}_pos").cast("int").alias(f"{leaf_name(a)}_pos") for a in prefixes]
    return current.select(*out)


def _rebase(path: str, element: dict[str, str]) -> Column:
    """Address ``path`` from the longest exploded prefix it extends."""
    best = max((a for a in element if path == a or path.startswith(a + ".")), key=len, default=None)
    if best is None:
        return F.col(path)
    rest = path[len(best) + 1:]
    col = F.col(element[best])
    for part in rest.split(".") if rest else []:
        col = col[part]
    return col


def select_paths(df: DataFrame, paths: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Flatten the paths and drop rows where any of them is null, as charts do."""
    flat = flatten_paths(df, paths, keep)
    cond = None
    for p in dict.fromkeys(paths):
        c = F.col(leaf_name(p)).isNotNull()
        cond = c if cond is None else cond & c
    return flat if cond is None else flat.where(cond)


def nest_rows(flat: DataFrame, keys: Sequence[str], position: str, fields: dict[str, str],
              name: str) -> DataFrame:
    """Fold flat rows back into one row per ``keys`` with an array ``name`` in ``position`` order.

    ``fields`` maps each element field to its flat column (dotted field names
    build nested structs one level deep, such as ``marca.nombre``). Rows with a
    null position contribute no element, so a record without elements gets
    an empty array.
    """
    groups: dict[str, list[tuple[str, str]]] = {}
    top: list[str] = []
    for field, column in fields.items():
        if "." in field:
            head, tail = field.split(".", 1)
            if head not in groups:
                top.append(head)
            groups.setdefault(head, []).append((tail, column))
        else:
            top.append(field)
    parts = []
    for field in top:
        if field in groups:
            inner = [F.col(c).alias(t) for t, c in groups[field]]
            present = None
            for _, c in groups[field]:
                test = F.col(c).isNotNull()
                present = test if present is None else present | test
            parts.append(F.when(present, F.struct(*inner)).alias(field))
        else:
            parts.append(F.col(fields[field]).alias(field))
    element = F.struct(F.col(position).alias("_pz_pos"), *parts)
    collected = flat.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.when(F.col(position).isNotNull(), element))).alias("_pz_items"))
    return collected.select(*keys, F.transform("_pz_items", lambda e: e.dropFields("_pz_pos")).alias(name))
