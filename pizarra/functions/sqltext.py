"""DuckDB SQL text for the upload casts, used by the reference queries.

The reference queries state in plain SQL what a job returns, so a test can
run them in DuckDB over the same tables and compare. These helpers spell the
cast rules of ``pizarra.functions.casts`` in DuckDB's dialect.
"""

from __future__ import annotations

import re

from pizarra.functions.casts import DATE_FORMATS

NUMBER_REGEX = "-?[0-9]+([.,][0-9]+)?"
INTEGER_REGEX = "-?[0-9]+"


def number_sql(text: str) -> str:
    t = f"trim({text})"
    return (f"CASE WHEN regexp_full_match({t}, '{NUMBER_REGEX}') "
            f"THEN CAST(replace({t}, ',', '.') AS DOUBLE) END")


def integer_sql(text: str) -> str:
    t = f"trim({text})"
    return f"CASE WHEN regexp_full_match({t}, '{INTEGER_REGEX}') THEN TRY_CAST({t} AS BIGINT) END"


def _one_format_sql(t: str, fmt: str) -> str:
    shape = re.sub(r"yyyy|yy|dd|MM", lambda m: "[0-9]{%d}" % len(m.group(0)), fmt)
    parts = {}
    for m in re.finditer(r"yyyy|yy|dd|MM", fmt):
        parts[m.group(0)[0]] = f"substr({t}, {m.start() + 1}, {len(m.group(0))})"
        if m.group(0) == "yy":
            parts["y"] = f"'20' || {parts['y']}"
    iso = f"{parts['y']} || '-' || {parts['M']} || '-' || {parts['d']}"
    return (f"CASE WHEN regexp_full_match({t}, '{shape}') "
            f"THEN CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END")


def date_sql(text: str, fmt_column: str) -> str:
    """Date text in the per-row format named by ``fmt_column``; null when it does not parse."""
    t = f"trim({text})"
    branches = " ".join(f"WHEN '{f}' THEN {_one_format_sql(t, f)}" for f in DATE_FORMATS)
    return f"CASE {fmt_column} {branches} END"
