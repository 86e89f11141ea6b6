"""Allow and block rules for URLs, matched in a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULE = "\0"  # key of a node's rule; no host label or path segment holds it


def build_trie(rules: Iterable[tuple[str, str]]) -> dict:
    """Build the trie of (verdict, rule) pairs.

    A rule is a host, a slash and the start of a path, such as ``example.org/news/``.
    Its labels are entered from the last to the first, then the whole segments of its
    path; what follows the path's last slash is kept at the node, as it may end within a
    segment.  Of rules with the same text, blocking wins.
    """
    root: dict = {}
    for verdict, rule in sorted(rules):
        if verdict not in ("allow", "block"):
            raise ValueError("a verdict is allow or block, not " + verdict)
        host, slash, path = rule.partition("/")
        if not slash:
            raise ValueError("a rule needs a slash after its host: " + rule)
        *segments, rest = path.split("/")
        node = root
        for key in [*(("host", x) for x in reversed(host.lower().split("."))), *(("path", x) for x in segments)]:
            node = node.setdefault(key, {})
        node.setdefault(RULE, {})[rest] = (verdict, rule)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """The verdict and text of the longest rule that fits, or two Nones."""
    best: tuple[str | None, str | None] = (None, None)
    if not host or not path.startswith("/"):
        return best
    node = trie
    for label in reversed(host.split(".")):
        node = node.get(("host", label))
        if node is None:
            break
        below, at = node, 1
        while below is not None:
            for rest, found in below.get(RULE, {}).items():
                if path.startswith(rest, at) and (best[1] is None or len(found[1]) > len(best[1])):
                    best = found
            end = path.find("/", at)
            if end < 0:
                break
            below, at = below.get(("path", path[at:end])), end + 1
    return best


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], otherwise: str = "allow",
               id_column: str = "page_id", url_column: str = "url", max_rules: int = 1_000_000) -> DataFrame:
    """Give each URL the verdict of the longest rule that fits it.

    The host runs from the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased, and includes a port; the path follows up to ``?``, ``#`` or the end.  A
    rule fits its host and all subdomains when the path starts with the rule's.  The trie
    is broadcast; more than ``max_rules`` rules raise an error.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (null when none
    fits) and ``verdict`` (``otherwise`` when none fits).  A null URL, or one without
    ``://``, has an empty host and path and fits no rule.  Further columns are ignored.
    """
    rules = list(rules)
    if len(rules) > max_rules:
        raise ValueError(f"{len(rules)} rules are more than the {max_rules} that may be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("struct<verdict string, rule string>")
    def match(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            yield pd.DataFrame([longest_match(trie.value, h, p) for h, p in zip(hosts, paths)],
                               columns=["verdict", "rule"], dtype=object)

    part = lambda group: F.coalesce(F.regexp_extract(url_column, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select(F.col(id_column), F.translate(part(1), upper, lower).alias("host"), part(2).alias("path"))
    return split.withColumn("found", match("host", "path")).select(
        id_column, "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
