"""Allow and block lists for URLs, matched by a trie over host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.storage import read_table

# Rules as (verdict, host and path), the lists applied to crawled pages.
PAGE_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# What a URL without a matching rule gets.
DEFAULT_VERDICT = "allow"

# The trie is sent to every task, so the rules' text must stay within this many characters.
MAX_RULE_CHARACTERS = 100_000_000


class UrlTrie:
    """Rules by host labels from the right, then by whole path segments and the start of one more.

    A rule fits its host and all hosts below it when the path starts with the rule's. The longest
    fitting rule wins; of equally long ones that of the longer host, and block before allow.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.hosts: dict = {}
        characters = 0
        for verdict, rule in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"a rule allows or blocks, not {verdict!r}")
            characters += len(rule)
            if characters > MAX_RULE_CHARACTERS:
                raise ValueError(f"the rules have more than {MAX_RULE_CHARACTERS} characters")
            host, slash, path = rule.partition("/")
            node = self.hosts
            for label in reversed(host.lower().split(".")):
                node = node.setdefault(label, {})
            # Labels never hold a slash, so this key cannot be one.
            node = node.setdefault("/", ({}, {}))
            *segments, last = path.split("/") if slash else [None]
            for segment in segments:
                node = node[0].setdefault(segment, ({}, {}))
            if node[1].get(last, (rule, ""))[1] != "block":
                node[1][last] = (rule, verdict)

    @staticmethod
    def _longest(node: tuple, path: str) -> tuple[str, str] | None:
        best = node[1].get(None)
        if not path.startswith("/"):
            return best
        for segment in path[1:].split("/"):
            longest = min(len(segment), max((len(start) for start in node[1] if start is not None), default=-1))
            best = next((node[1][segment[:n]] for n in range(longest, -1, -1) if segment[:n] in node[1]), best)
            node = node[0].get(segment)
            if node is None:
                break
        return best

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule and its verdict, or none."""
        best, node = None, self.hosts
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            found = self._longest(node["/"], path) if "/" in node else None
            if found and (best is None or len(found[0]) >= len(best[0])):
                best = found
        return best


def url_host(url: str | Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = DEFAULT_VERDICT) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages`` (page_id, url).

    ``rule`` is the rule that decided, as host and path, or null where ``default`` did. A URL that is
    null or has no ``://`` has an empty host and path, which no rule fits. Repeated rows are judged
    alike; other columns are ignored.
    """
    trie = UrlTrie(rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.match(host, path) or (None, default) for host, path in zip(hosts, paths)]
        return pd.DataFrame(found, columns=["rule", "verdict"], dtype=object)

    return (pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
            .withColumn("judged", judged("host", "path")).select("page_id", "host", "path", "judged.*"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """``PAGE_RULES`` applied to the whole ``pages`` table."""
    return judge_urls(read_table(spark, root, "pages"), PAGE_RULES)
