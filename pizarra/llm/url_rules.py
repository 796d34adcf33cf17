"""URL filter: pattern rules that block or allow pages by their address.

Each rule is a regular expression with the literal tokens that any match must
contain. Rules are indexed by the literal that is rarest among the URLs judged.
The tokens of a URL fetch the rules indexed under them, and only those rules
run their expressions. Of the rules that match, the longest decides.

Defined results: a null URL or one without ``://`` has an empty host and path
and no rule, and gets the default verdict.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """A rule by its name, the expression searched in host and path, its literal tokens, and its verdict."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    verdict: str


def site_rule(address: str, verdict: str) -> Rule:
    """A rule such as ``example.net/en/`` for a host, its subdomains, and the paths that start like the rule's.

    A host is lower case, a path keeps its case. The last token of a path may
    go on in the URL, so it is a literal only when a separator ends it.
    """
    host, slash, path = address.partition("/")
    ended = re.sub(r"[A-Za-z0-9]+$", "", path)
    return Rule(address, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}",
                tuple(_TOKEN.findall(f"{host}/{ended}".lower())), verdict)


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _index(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, list[tuple[re.Pattern, Rule]]]:
    """Rules by their rarest token, as counted over all URLs; one count per token of the rules reaches the driver."""
    literals = sorted({token for rule in rules for token in rule.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit("[a-z0-9]+"), F.lit(0)))
    counts = (urls.select(F.explode(F.array_intersect(tokens, F.lit(literals) if literals else F.lit([]).cast("array<string>")))
                          .alias("token")).groupBy("token").count())
    seen = {row["token"]: row["count"] for row in counts.collect()}
    index = defaultdict(list)
    for rule in rules:
        rarest = min(rule.tokens, key=lambda token: (seen.get(token, 0), token), default="")
        index[rarest].append((re.compile(rule.pattern), rule))
    return dict(index)


def judge_urls(pages: DataFrame, url: str, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of these names."""
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    index = _index(parts, rules)

    @F.arrow_udf("rule string, verdict string")
    def judge(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        found = []
        for host, path in zip(hosts.to_pylist(), paths.to_pylist()):
            address = host + path
            candidates = (entry for token in {"", *_TOKEN.findall(address.lower())} for entry in index.get(token, ()))
            matching = (rule for pattern, rule in candidates if host and pattern.search(address))
            rule = max(matching, key=lambda rule: (len(rule.name), rule.name), default=None)
            found.append({"rule": rule and rule.name, "verdict": rule.verdict if rule else default})
        return pa.array(found, pa.struct([("rule", pa.string()), ("verdict", pa.string())]))

    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
