"""URL allow and block lists, matched through a trie.

The trie leads from the last host label to the first, and from there along the
path's segments. A rule holds for its host and all subdomains where the path
starts with the rule's. The rule with the most host labels wins, then the one
with the longest path; of an allow and a block rule for the same place, block.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About 1 GB of trie; longer lists have no place in a broadcast.
MAX_RULES = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class Node:
    """A host label or a path segment. ``rules`` holds the rules that end here,
    by the text with which the next segment must start."""

    labels: dict[str, Node] = field(default_factory=dict)
    segments: dict[str, Node] = field(default_factory=dict)
    rules: dict[str, UrlRule] = field(default_factory=dict)


def build_trie(rules: Iterable[UrlRule]) -> Node:
    root = Node()
    for count, rule in enumerate(rules, 1):
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
        node = root
        for label in reversed(rule.host.lower().split(".")):
            node = node.labels.setdefault(label, Node())
        *whole, start = rule.path.split("/")
        for segment in whole:
            node = node.segments.setdefault(segment, Node())
        if start not in node.rules or rule.verdict == "block":
            node.rules[start] = rule
    return root


def _on_path(node: Node, segments: list[str]) -> UrlRule | None:
    best = None
    for segment in segments:
        fitting = [start for start in node.rules if segment.startswith(start)]
        if fitting:
            best = node.rules[max(fitting, key=len)]
        node = node.segments.get(segment)
        if node is None:
            break
    return best


def find_rule(root: Node, host: str, path: str) -> UrlRule | None:
    node, best, segments = root, None, path.split("/")
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        best = _on_path(node, segments) or best
    return best


def match_urls(pages: DataFrame, rules: Iterable[UrlRule], default: str = "allow") -> DataFrame:
    """Judge every row's ``url``: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the
    end, in lower case; the path from there to ``?``, ``#`` or the end. A null
    url or one without ``://`` has neither and, like any url that no rule fits,
    gets a null rule and the verdict ``default``. Other columns are ignored.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        found = [find_rule(trie.value, *x) for x in zip(host, path, strict=True)]
        return pd.DataFrame(
            {"rule": [r and str(r) for r in found], "verdict": [r.verdict if r else default for r in found]}
        )

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce("url", F.lit(""))
    return (
        pages.select(
            "page_id",
            F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER).alias("host"),
            F.regexp_extract(url, parts, 2).alias("path"),
        )
        .withColumn("judged", judge("host", "path"))
        .select("page_id", "host", "path", "judged.rule", "judged.verdict")
    )
