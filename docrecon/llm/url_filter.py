"""Allow and block rules for page addresses, matched through one trie.

The trie's first levels are the labels of a host read from the right (``org``,
``example``, ``www``), below each host end hang the segments of a path. The rules are
a configured list, so the trie is small and travels to the executors with the job.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docrecon.llm.storage import evaluated_once


class Rule(NamedTuple):
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass
class Node:
    """A host label or path segment; ``paths`` is the root of a host's path tree."""

    children: dict[str, Node] = field(default_factory=dict)
    paths: Node | None = None
    prefixes: list[tuple[str, Rule]] = field(default_factory=list)


def build_trie(rules: Sequence[Rule]) -> Node:
    """The rules as a trie. A rule's last path segment may be a part of a segment, so it
    is kept as a prefix on the node of the segments before it, longest first."""
    root = Node()
    for rule in rules:
        node = root
        for label in reversed(rule.host.split(".")):
            node = node.children.setdefault(label, Node())
        node.paths = node = node.paths or Node()
        *whole, last = rule.path.split("/")
        for segment in whole:
            node = node.children.setdefault(segment, Node())
        node.prefixes.append((last, rule))
        node.prefixes.sort(key=lambda entry: -len(entry[0]))
    return root


def longest_match(root: Node, host: str, path: str) -> Rule | None:
    """The rule with the longest host that fits and, for that host, the longest path."""
    best, node = None, root
    for label in reversed(host.split(".")):
        node = node.children.get(label)
        if node is None:
            break
        if node.paths:
            best = _longest_path(node.paths, path) or best
    return best


def _longest_path(node: Node | None, path: str) -> Rule | None:
    best = None
    for segment in path.split("/"):
        best = next((rule for prefix, rule in node.prefixes if segment.startswith(prefix)), best)
        node = node.children.get(segment)
        if node is None:
            break
    return best


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower
    case; empty for a null address or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty where the host is."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: key, host, path, the rule that decides (``host`` + ``path``) and the verdict.

    An address that no rule fits, a null one and one without a host get a null rule and
    the ``default`` verdict. Repeated rows are judged each; other columns are not read.
    """
    trie = build_trie(rules)

    @F.pandas_udf("rule string, verdict string")
    def decide(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [longest_match(trie, host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [r and r.host + r.path for r in found],
                                "verdict": [r.verdict if r else default for r in found]}, dtype=object)

    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    return (parts.withColumn("decided", evaluated_once(decide)("host", "path"))
            .select(key, "host", "path", "decided.rule", "decided.verdict"))
