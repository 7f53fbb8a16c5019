"""URL rules against a direct reading of what a rule fits."""

import random
import re

import pytest

from answerscope.llm.url_filters import PAGE_RULES, UrlTrie, judge_urls, page_verdicts


def expected(url, rules, default="allow"):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for verdict, rule in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule), len(rule_host), verdict == "block", rule, verdict))
    return (host, path, *(max(fits)[3:] if fits else (None, default)))


URLS = [None, "", "example.org/es/", "http://", "https://Example.ORG", "https://example.org/", "http://a.example.org/es/x?y",
        "http://a.example.org/es", "http://example.org/en/1", "http://example.org/en/19/z#k", "http://example.org/en/2",
        "http://notexample.org/en/1", "ftp://x.com/fr/", "http://x.com/de/1://y.org/", "http://com/de/", "http://x.com?/de/",
        "http://ÉCOLE.org/é", "\nhttp://x.org/a\nb", "http://x..com//fr/", "http://org"]


def test_page_rules(spark):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(URLS + URLS)], "page_id long, url string, host string")
    found = {r[0]: tuple(r)[1:] for r in judge_urls(pages, PAGE_RULES).collect()}
    assert found == {i: expected(url, PAGE_RULES) for i, url in enumerate(URLS + URLS)}
    assert judge_urls(pages.limit(0), PAGE_RULES).count() == 0


def test_random_rules():
    rng = random.Random(2)

    def pick(least, most, items="ab"):
        return [rng.choice(items) for _ in range(rng.randrange(least, most))]

    for _ in range(300):
        rules = [(rng.choice(["allow", "block"]), ".".join(pick(1, 4)) + rng.choice(["", "/"]) * 1) for _ in range(4)]
        rules += [(rng.choice(["allow", "block"]), ".".join(pick(1, 3)) + "/" + "/".join(pick(1, 4, ["a", "ab", "", "b"])))
                  for _ in range(8)]
        trie = UrlTrie(rules)
        for _ in range(20):
            url = "http://" + ".".join(pick(1, 5)) + rng.choice(["", "/"]) + "/".join(pick(0, 4, ["a", "ab", "", "abc"]))
            host, path, rule, verdict = expected(url, rules)
            assert (trie.match(host, path) or (None, "allow")) == (rule, verdict), (url, rules)


def test_whole_table(spark, small):
    pages = dict(map(tuple, spark.read.parquet(f"{small}/pages.parquet").select("page_id", "url").collect()))
    found = page_verdicts(spark, small).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == {i: expected(url, PAGE_RULES) for i, url in pages.items()}
    assert {"allow", "block"} <= {r["verdict"] for r in found}


def test_unknown_verdict():
    with pytest.raises(ValueError):
        UrlTrie([("deny", "org/")])
